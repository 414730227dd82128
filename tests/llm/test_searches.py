"""Ranked search, inner products and token alignment against plain versions."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from docweave.llm import inner_products, ranked_search as ranked
from docweave.llm.jobs import benchmark_search, document_token_alignment, nearest_vectors
from docweave.llm.inner_products import largest_inner_products
from docweave.llm.ranked_search import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(documents, items, top=20):
    counted = [(i, Counter(terms(text))) for i, text in documents]
    filled = [c for _, c in counted if c]
    n, total = len(filled), sum(sum(c.values()) for c in filled)
    holding = Counter(t for c in filled for t in c)
    asked = defaultdict(list)
    for item, text in set(items):
        asked[item] += terms(text)
    out = []
    for item, words in asked.items():
        scores = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in words if c[t])
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_search_of_benchmark_items_equals_scoring_every_document(spark, request, folder):
    path = request.getfixturevalue(folder)
    documents, items = ([tuple(r) for r in spark.read.parquet(f"{path}/{t}.parquet").select(c, "text").collect()]
                        for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert ordered(benchmark_search(spark, path).collect()) == best_documents(documents, items)


def test_search_over_small_blocks_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(ranked, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(ranked, "BLOCK_POSTINGS", 20)
    monkeypatch.setattr(ranked, "QUERY_TERMS", 4)
    texts = [None, "", " .,-", "Rare", "rare RARE the", "é_é", "the " * 500, *[f"the cat {i % 7} sat" for i in range(90)]]
    documents = [(i, t) for i, t in enumerate(texts)] + [(3, "Rare"), (None, "rare")]
    items = [(1, "the rare cat"), (1, "the rare cat"), (2, "É é the the"), (3, None), (4, "?"), (5, "absent"), (None, "3 sat")]
    found = ranked_search(spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").coalesce(2),
                          spark.createDataFrame(items, "item_id long, text string"), top=5)
    assert ordered(found.collect()) == best_documents(documents, items, 5)


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "word")], none.schema)
    assert ranked_search(none, some).isEmpty() and ranked_search(some, none).isEmpty()


def largest_products(rows, top=5, every=50):
    usable = [(i, np.floor(256 * np.array(v, np.float64)).astype(np.int64)) for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for own, (i, v) in enumerate(usable):
        if i % every == 0:
            scores = sorted((-int(v @ w), j) for at, (j, w) in enumerate(usable) if at != own and len(v) == len(w))
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_inner_products_of_embeddings_equal_all_pairs(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, nearest_vectors(spark, path).collect())) == largest_products(rows)


def test_inner_products_over_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK_BYTES", 8 * 3 * 20)
    monkeypatch.setattr(inner_products, "QUERIES", 8)
    monkeypatch.setattr(inner_products, "STEP_CELLS", 60)
    random = np.random.default_rng(1)
    rows = [(i, (random.normal(size=3) * random.choice([0.01, 1, 30])).tolist()) for i in range(300)]
    rows += [(300, [1.0, 2.0, 3.0])] * 9 + [(400, None), (401, []), (402, [1.0, None, 0.0]), (403, [float("nan")] * 3),
                                            (None, [1.0, 1.0, 1.0]), (0, [5.0]), (10, [0.0, 0.0, 0.0]), (20, [7.0, 1.0])]
    given = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<double>, length double")
    found = largest_inner_products(given, "vec_id % 10 = 0").collect()
    assert sorted(map(tuple, found)) == largest_products(rows, every=10)
    assert largest_inner_products(given.limit(0)).isEmpty()


def aligned_tokens(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in byte-level tokens
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def b_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    found, counts = [], Counter()
    for i, text in rows:
        groups, links = [], []
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes, b_parts = [bytes(letters[c] for c in t) for t in a.tokens], [b_bytes(x) for x in b]
        if not text or not b"".join(a_bytes) == b"".join(b_parts) == (" " + text).encode():
            found.append((i, 0, 0, links, ""))
            continue
        a_ends, b_ends = np.cumsum([len(t) for t in a_bytes]).tolist(), np.cumsum([len(t) for t in b_parts]).tolist()
        x = y = 0
        for end in sorted(set(a_ends) & set(b_ends)):
            p, q = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a.ids[x:p])) + "|" + ",".join(map(str, b[y:q])))
            links.append((a.ids[p - 1], b[q - 1]))
            x, y = p, q
        counts.update(links)
        found.append((i, len(a.ids), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(i, n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links),
             sum(counts[x] for x in links), digest) for i, n_a, n_b, links, digest in found]


def test_token_alignment_equals_the_tokenizers_own_tokens(spark, odd, tmp_path):
    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").where("length(text) < 3000 or text is null")
    # Texts made up for this test.
    more = [(-1, None), (-2, ""), (-3, "a▁b"), (-4, "</s><|endoftext|> <0x41>"), (-5, "  two  spaces \n\n end "), (-6, "日本 語é\0"),
            (-7, "y" * 5000), (None, " x"), (-8, "​🙂 ok"), (-8, "​🙂 ok")]
    documents = documents.union(spark.createDataFrame(more, "doc_id long, text string"))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    expected = aligned_tokens([tuple(r) for r in documents.collect()])
    got = document_token_alignment(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, got)) == Counter(expected)
    assert document_token_alignment(spark, str(tmp_path)).columns == [
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
