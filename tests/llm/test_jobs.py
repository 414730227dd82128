"""Jobs over whole tables against plain versions that read the same tables row by row."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from docweave.llm import jobs


def email(m):
    return True


def address(m):
    return all(int(part) <= 255 for part in m.group().split("."))


def card(m):
    digits = [int(c) for c in m.group() if c.isdigit()]
    doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
    return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def phone(m):
    return 8 <= sum(c.isdigit() for c in m.group()) <= 15


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", email),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", address),
    "card": (r"[0-9]([\x20-]?[0-9])+", card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", phone),
}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_basic_personal_data_equals_plain_matching(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = Counter()
    for r in spark.read.parquet(f"{path}/documents.parquet").collect():
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, r.text or "") if valid(m)]
                 for kind, (pattern, valid) in KINDS.items()}
        joined = ",".join(s for own in spans.values() for s in own)
        expected[(r.doc_id, *[len(own) for own in spans.values()], hashlib.sha256(joined.encode()).hexdigest())] += 1
    found = jobs.document_personal_data(spark, path).collect()
    assert Counter((r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in found) == expected
    assert sum(sum(k[1:5]) for k in expected) > 20
    for r in found:
        assert len([s for s in r.spans.split(",") if s]) >= r.n_email + r.n_ip + r.n_card + r.n_phone


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_archived_pages_read_back_with_one_response_for_each_large_payload(spark, request, folder):
    path = request.getfixturevalue(folder)
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{path}/pages.parquet").collect()}
    newest = {}
    for page, payload in pages.items():
        newest[payload] = max(page, newest.get(payload, page))
    expected = {}
    for page, payload in pages.items():
        first = newest[payload] if len(payload) >= 1000 else page
        expected[page] = (len(payload), hashlib.sha1(payload).hexdigest(), *(("response", None) if first == page else ("revisit", first)))
    found = jobs.page_archive(spark, path).collect()
    assert len(found) == len(pages)
    assert {r.page_id: tuple(r)[1:5] for r in found} == expected


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_documents_lie_in_equal_shards_without_gaps(spark, request, folder):
    path = request.getfixturevalue(folder)
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode()))
                    for r in spark.read.parquet(f"{path}/documents.parquet").collect())
    found = jobs.document_shards(spark, path).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == texts
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_every_document_has_its_pieces_back(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = jobs.document_pieces(spark, path).collect()
    assert len(found) == spark.read.parquet(f"{path}/documents.parquet").count() and all(r.round_trip for r in found)
