"""Quality, near duplicates, tokens, pieces and packing against plain versions and the tokenizer libraries."""

import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each, pack
from docweave.llm import alignment
from docweave.llm.near_duplicates import near_duplicates
from docweave.llm.packing import pack_documents, plan_packing, token_sequences
from docweave.llm.quality import RULES, estimate_posteriors, judge_quality
from docweave.llm.sentence_pieces import decode_pieces, encode_pieces
from docweave.llm.token_counts import PieceCounter, marked_pieces, token_counts
from docweave.llm.tokens import default_ranks_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, quality string, id long"  # the last two clash with the operators' own names
# Texts made up for these tests.
TEXTS = [None, "", " \n\t", "one", "One", "a b", "A  b\n", "é ñ 日本語 ü", "a\n\nb\na\na", "x " * 3000, "y" * 20_000,
         "the cat sat on the mat and then the cat sat on the mat again", "trailing ", " leading", "a \n b", "a  b",
         *["start %d of a text whose other words are all the same in every copy that we make" % i for i in range(30)]]


@pytest.fixture(scope="module")
def odd_texts(spark):
    rows = [(i, t, "q", 7) for i, t in enumerate(TEXTS)] + [(3, "one", "q", 7), (None, "one", "q", 7)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_texts(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(*[words[i:] for i in range(width)])) or ({tuple(words)} if words else set())


def linked_components(rows, width):
    """Components of all pairs of (id, text) with a similarity of 0.8 or more."""
    sets = defaultdict(list)
    for i, text in rows:
        sets[i].append(shingles(text, width))
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if any(x and y and 100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(odd_texts, width):
    rows = odd_texts.collect()
    expected = linked_components([(r.doc_id, r.text) for r in rows if r.doc_id is not None], width)
    got = near_duplicates(odd_texts, shingle_words=width).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in rows)
    assert all(r.component_id == expected.get(r.doc_id) for r in got)
    assert all(r.kept == (r.doc_id is None or r.component_id == r.doc_id) for r in got)
    assert sum(r.n_shingles for r in got) == sum(len(shingles(r.text, width)) for r in rows)


def test_near_duplicates_of_documents_equal_all_pairs(spark, tiny):
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    expected = linked_components([(r.doc_id, r.text) for r in documents.collect()], 2)
    assert {r.doc_id: r.component_id for r in near_duplicates(documents, shingle_words=2).collect()} == expected


def test_large_families_are_compared_in_blocks(odd_texts, monkeypatch):
    monkeypatch.setattr("docweave.llm.near_duplicates.BLOCK_SHINGLES", 60)
    rows = [(r.doc_id, r.text) for r in odd_texts.where("doc_id is not null").collect()]
    got = near_duplicates(odd_texts.where("doc_id is not null"), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == linked_components(rows, 2)


def test_nothing_in_nothing_out(no_texts):
    assert near_duplicates(no_texts).isEmpty()
    assert judge_quality(no_texts).isEmpty()
    assert pack_documents(no_texts, default_ranks_path()).isEmpty()


def plain_measures(text):
    text = text or ""
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered))


def test_text_measures_equal_plain_counts(odd_texts):
    for row in judge_quality(odd_texts).collect():
        q = row.quality
        expected = plain_measures(row.text)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == expected
        assert q.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])


def test_quality_agrees_with_labels_it_has_not_seen(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = judge_quality(spark.read.parquet(f"{sf001}/documents.parquet")).where("quality.n_words >= 10")
    right = judged.join(labels, "doc_id").groupBy("label").agg(
        F.avg((F.col("quality.kept").cast("int") == F.col("label")).cast("int")).alias("share"))
    shares = {r.label: r.share for r in right.collect()}
    assert shares[1] > 0.97 and shares[0] > 0.9


def test_posteriors_weigh_rules_by_accuracy():
    good = [i for i, rule in enumerate(RULES) if rule.good]
    patterns = np.array([sum(2 ** i for i in good), 0b11, 0])
    posterior, accuracy = estimate_posteriors(patterns, np.array([900.0, 90.0, 10.0]))
    assert posterior[0] > 0.9 and posterior[1] < 0.1 and posterior[2] == pytest.approx(0.5)
    assert (accuracy >= 0.55).all()


def test_packing_holds_every_token_once(odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter(tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in odd_texts.collect())
    packed = pack_documents(odd_texts, default_ranks_path(), with_ids=True)
    rows, whole = packed.collect(), Counter()
    by_sequence, by_document = defaultdict(list), defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append(r)
        by_document[r.doc_id].append(r)
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        assert r.piece == 0 or r.length == 1024
    for doc_id, pieces in by_document.items():
        if doc_id not in (None, 3):  # these ids come twice
            whole[tuple(t for r in sorted(pieces, key=lambda r: r.piece) for t in r.ids)] += 1
    assert not whole - expected
    for members in by_sequence.values():
        end = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024
    assert token_sequences(packed).select(F.sum(F.size("ids"))).first()[0] == sum(r.length for r in rows)


def test_pipeline_keeps_different_texts_that_share_an_id(spark):
    copied, other, third = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    rows = [(5, copied), (3, copied), (None, copied), (3, other), (None, third), (None, third), (4, None)]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {tuple(r) for r in kept} == {(3, copied), (3, other), (None, third), (4, None)} and len(kept) == 4


def test_pipeline_returns_every_token(spark, odd_texts):
    packed = pack(spark, odd_texts, "")
    assert token_sequences(packed).select(F.sum(F.size("ids"))).first()[0] == packed.select(F.sum("length")).first()[0]


@pytest.mark.parametrize("low, high, most", [(1, 1025, 1.005), (300, 600, 1.05), (1024, 1025, 1.0), (700, 800, 1.47)])
def test_plans_come_close_to_the_least_number_of_sequences(low, high, most):
    counts = np.bincount(np.random.default_rng(1).integers(low, high, 50_000), minlength=1025)
    plan = plan_packing(counts, 1024)
    assert (plan.placed == counts).all()
    assert plan.sequences <= most * -(-int(counts @ np.arange(1025)) // 1024)


def test_pieces_equal_the_model_library_and_decode(odd_texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = odd_texts.withColumn("ids", encode_pieces(F.col("text"), path))
    for r in encoded.withColumn("decoded", decode_pieces(F.col("ids"), path)).collect():
        assert r.ids == library.encode(r.text or "")
        assert r.decoded == (r.text or "")


def greedy(word, pieces):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 0
        word, count = word[size:], count + 1
    return count


def test_piece_counts_equal_greedy_matching(odd_texts):
    pieces = set(marked_pieces(["a", "ab", "abc", "##bcd", "##cd", "##d", "##b", "##bcde", "##cb"]))
    counter = PieceCounter(pieces)
    rng = np.random.default_rng(2)
    for _ in range(3000):
        word = "▁" + "".join(rng.choice(list("abcde"), rng.integers(1, 12)))
        assert counter.pieces(word) == greedy(word, pieces), word
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for r in odd_texts.withColumn("c", token_counts(F.col("text"), path)).collect():
        assert r.c.n_words == len((r.text or "").split()) and r.c.n_tokens >= r.c.n_words


def test_links_are_weighed_few_documents_at_a_time():
    rows = 2 * alignment.ROWS_AT_ONCE + 1
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(rows)), pa.array([1] * rows), pa.array([1] * rows), pa.array([[i % 2] for i in range(rows)], pa.list_(pa.int32())),
         pa.array([""] * rows)], names=["id", "n_a", "n_b", "links", "groups_sha256"])
    counts = next(alignment._counted(2)([batch])).column("n").to_numpy()
    parts = list(alignment._weighed(counts, counts == counts.max())([batch]))
    assert max(p.num_rows for p in parts) == alignment.ROWS_AT_ONCE
    out = pa.Table.from_batches(parts).to_pydict()
    assert out["id"] == list(range(rows)) and out["n_best"] == [1 - i % 2 for i in range(rows)]
    assert out["count_sum"] == [int(counts[i % 2]) for i in range(rows)]
