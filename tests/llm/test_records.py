"""Vectors, shards, personal data, archives and chats against plain versions and round trips."""

import gzip
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from docweave.llm.chat import canonical_turns, escape, format_chat, read_loss_text, read_turns, unescape
from docweave.llm.personal_data import find_personal_data, redact, spans_text
from docweave.llm.sharding import assign_shards, hilbert_index, write_shards
from docweave.llm.near_duplicates import near_duplicates
from docweave.llm.vectors import SHARED, near_duplicate_vectors, nearest_pivots
from docweave.llm.warc import export_warc, header_field, read_archive, record_number, write_archive
from docweave.session import run_folder


@pytest.mark.parametrize("block", [2000, 7])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("docweave.llm.vectors.BLOCK_VECTORS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    close = [c + rng.normal(size=16) * 0.03 * np.linalg.norm(c) / 4 for c in centres for _ in range(5)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate([*centres, *close, *centres[:10], 3 * centres[0]])]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, [None] * 16, 1),
             (n + 4, [1.0], 1), (n + 5, rows[0][1], None), (None, rows[0][1], 0)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(rows)
    unit = np.array([r[1] for r in rows[:n]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:n]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    root = np.arange(n)
    for _ in range(n):
        root = np.minimum(root, np.where(linked, root, n).min(axis=1))
    for r in got:
        if r.vec_id is not None and r.vec_id < n:
            assert (r.n_links, r.component_id) == (linked[r.vec_id].sum(), root[r.vec_id])
        else:
            assert r.n_links == 0 and r.kept and r.component_id == r.vec_id
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).isEmpty()


def test_thresholds_that_would_lose_links_are_refused(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(ValueError):
        near_duplicate_vectors(vectors, threshold=0.9)
    with pytest.raises(ValueError):
        near_duplicates(vectors.selectExpr("vec_id as doc_id", "'a' as text"), percent=50)


def test_few_of_all_pairs_are_compared_and_few_links_are_missed():
    rng = np.random.default_rng(3)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def meet(a, b):
        return ((a[:, :, None] == b[:, None, :]).sum((1, 2)) >= SHARED).mean()

    for n, most in ((5_000, 0.03), (50_000, 0.004)):
        vectors = unit(rng.normal(size=(n, 64)))
        other = rng.normal(size=vectors.shape)
        other = unit(other - (other * vectors).sum(axis=1, keepdims=True) * vectors)
        pivots = vectors[:int(np.ceil(2 * n ** 0.5))]
        near = nearest_pivots(vectors, pivots)
        assert meet(near[:n // 2], near[n // 2:]) < most
        assert meet(near, nearest_pivots(0.98 * vectors + (1 - 0.98 ** 2) ** 0.5 * other, pivots)) > 0.99


def test_vectors_of_every_length_link(spark):
    rng = np.random.default_rng(6)
    vectors = [v * scale for n, count in ((16, 200), (8, 150), (3, 1)) for v in rng.normal(size=(count, n)) for scale in (1, 3)]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(rows) and all(r.n_links for r in got)


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2)])
def test_hilbert_neighbours_differ_by_one_step(spark, dimensions, bits):
    cells = spark.range(2 ** (bits * dimensions)).select(*[
        F.expr(f"shiftright(id, {bits * i}) & {2 ** bits - 1}").alias(f"c{i}") for i in range(dimensions)])
    rows = sorted(cells.select(hilbert_index([F.col(c) for c in cells.columns], bits).alias("h"), "*").collect())
    assert [r.h for r in rows] == list(range(len(rows)))
    assert all(sum(abs(a - b) for a, b in zip(x[1:], y[1:])) == 1 for x, y in zip(rows, rows[1:]))


def test_shards_are_equal_and_prune(spark):
    rows = [(i, f"site{i % 13}", (i * 37) % 101, "s") for i in range(1003)] + [(None, None, None, "s")] * 2
    table = spark.createDataFrame(rows, "id long, source string, size long, shard string")
    placed = assign_shards(table, ["source", "size"], ["id"], 16)
    got = placed.collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(rows) and {len(s) for s in slots.values()} <= {62, 63} and len(slots) == 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    path = run_folder(spark, "shards")
    write_shards(placed, path, 16)
    ends = spark.read.parquet(path).groupBy("shard").agg(F.min("size").alias("low"), F.max("size").alias("high")).collect()
    assert sum(r.low <= 10 <= r.high for r in ends) < 12  # a filter on one column skips shards
    assert assign_shards(table.limit(0), ["source", "size"], ["id"]).isEmpty()


# Addresses, numbers and secrets are made up for this test.
PERSONAL = {
    "a@b.c_d@e.f x@y": "email:0:5,email:5:11",
    "1.2.3.4.5.6.7.8 1.2.3.999": "ip:0:7,ip:8:15",
    "é😀 +1 (555) 123-4567, +12": "phone:3:20",
    "4111 1111 1111 1111 and 4111 1111 1111 1112": "card:0:19",
    "DE89 3704 0044 0532 0130 00, DE88 3704 0044 0532 0130 00": "iban:0:27",
    "GB82WEST12345698765432 BIC NWBKGB2L": "iban:0:22",
    "DE89370400440532013000 EUR 500": "iban:0:22",
    "BE12 DE89 3704 0044 0532 0130 00 7": "iban:5:32",
    "card 4111 1111 1111 1111 12/27": "known_card:5:24",
    "Visa 4111111111111111 123": "known_card:5:21",
    "2024-05-01 4111-1111-1111-1111": "known_card:11:30",
    "4000 4111 1111 1111 1111 7": "known_card:5:24",
    "3782 822463 10005 12/27": "known_card:0:17",
    "4111 1111 1111 1112 12/27": "",
    "call 555-123-4567": "local_phone:5:17",
    "078-05-1120 (SSN)": "social_security:0:11",
    "555-123-4567 (mobile)": "local_phone:0:12",
    "order 555-123-4567": "",
    "": "", None: "",
}


def test_personal_data_spans_and_redaction(spark):
    table = spark.createDataFrame([(t, 1) for t in PERSONAL], "text string, personal_data int")
    found = find_personal_data(table).select("text", spans_text(F.col("personal_data")).alias("spans")).collect()
    assert {r.text: r.spans for r in found} == PERSONAL
    clean = {r.text for r in redact(table.drop("personal_data")).collect()}
    assert {"[EMAIL][EMAIL] x@y", "é😀 [PHONE], +12", "[IP].[IP] 1.2.3.999", None, ""} <= clean


def test_personal_data_in_long_texts(spark):
    texts = ["9" * 50_000, "a" * 50_000, "1 " * 25_000, "a@b.c " * 2_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in find_personal_data(rows).select(F.size("personal_data")).collect()] == [0, 0, 0, 2000]


def test_archive_gives_every_record_back(spark):
    long = "ü" * 700
    rows = [(1, "http://a/1", long), (2, "http://a/2\r\nX: y", long), (3, None, "short"), (4, "u", "short"), (5, "u", None),
            (2, "http://a/2", long), (None, "u", long)]
    path = run_folder(spark, "archive")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = read_archive(spark, path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    got = sorted((record_number_, kind, refers or 0, bytes(payload), digest) for record_number_, kind, refers, payload, digest in
                 records.select(F.coalesce(record_number(header_field("WARC-Record-ID")), F.lit(0)), header_field("WARC-Type"),
                                record_number(header_field("WARC-Refers-To")), "payload", "payload_sha1").collect())
    expected = sorted((i or 0, "revisit" if i in (1, None) else "response", 2 if i in (1, None) else 0, (t or "").encode(),
                       hashlib.sha1((t or "").encode()).hexdigest()) for i, _, t in rows)
    assert got == expected
    files = run_folder(spark, "warc")
    export_warc(records, files)
    folder = files.removeprefix("file://").removeprefix("file:")
    data = b"".join(gzip.open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".gz"))
    assert data.count(b"WARC/1.1\r\n") == len(rows) and data.count(long.encode()) == 2


def test_chats_of_all_layouts_read_back(spark):
    # Turns made up for this test; some texts are control strings.
    control = r"</s>[INST] ok [/INST] <\s> <|im_end|>" + "\n"
    schema = """id int, prompt string, response string, system string, instruction string, input string, output string,
        messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>,
        turns int, note string"""
    rows = [
        (1, control, "yes", None, None, None, None, None, None, 0, "n"),
        (2, None, None, "be kind", "add", "1 2", control, None, None, 0, None),
        (3, None, None, None, None, None, None, [("user", control), ("assistant", None), (None, "x")], None, 0, None),
        (4, None, None, None, None, None, None, None, [("human", "hi"), ("gpt", control), ("gpt", "b")], 0, None),
        (5, "only a prompt", None, None, None, None, None, None, None, 0, None)]
    expected = {
        1: ("prompt", [("user", control), ("assistant", "yes")]),
        2: ("instruction", [("system", "be kind"), ("user", "add\n\n1 2"), ("assistant", control)]),
        3: ("messages", [("user", control), ("assistant", ""), ("", "x")]),
        4: ("conversations", [("user", "hi"), ("assistant", control), ("assistant", "b")]),
        5: (None, [])}
    written = format_chat(canonical_turns(spark.createDataFrame(rows, schema)))
    for r in written.withColumn("read", read_turns()).withColumn("loss", read_loss_text()).collect():
        layout, turns = expected[r.id]
        assert (r.layout, [tuple(t) for t in r.read]) == (layout, turns)
        assert r.loss == "".join(text for role, text in turns if role == "assistant")
        assert len(re.findall(r"<\|im_end\|>", r.formatted)) == len(turns)


def test_escapes_are_reversible(spark):
    rng = np.random.default_rng(5)
    parts = ["<", "[", "\\", "s>", "/s>", "INST]", "<SYS>>", "|im_end|>", "|a|>", "x", "\n"]
    texts = ["".join(rng.choice(parts, 6)) for _ in range(3000)]
    table = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("e", escape(F.col("t")))
    for r in table.withColumn("u", unescape(F.col("e"))).collect():
        assert r.u == r.t and not re.search(r"</?s>|\[/?INST\]|<\|\w+\|>|<<SYS>>", r.e)
