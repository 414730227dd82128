"""Jobs over whole tables of a folder: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.alignment import align_tokenizers
from docweave.llm.inner_products import largest_inner_products
from docweave.llm.near_duplicates import near_duplicates
from docweave.llm.packing import pack_documents
from docweave.llm.personal_data import BASE_KINDS, find_personal_data, spans_text
from docweave.llm.quality import judge_quality
from docweave.llm.ranked_search import ranked_search
from docweave.llm.sentence_pieces import decode_pieces, encode_pieces
from docweave.llm.sharding import assign_shards
from docweave.llm.token_counts import token_counts
from docweave.llm.tokens import default_ranks_path
from docweave.llm.vectors import near_duplicate_vectors
from docweave.llm.warc import header_field, read_archive, record_number, write_archive
from docweave.session import run_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words, greedy word-piece tokens and unknown words of every document."""
    documents = _table(spark, source_dir, "documents")
    return documents.select("doc_id", token_counts(F.col("text"), _piece_model()).alias("c")).select("doc_id", "c.*")


def vector_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, components and survivors among the embeddings of each label, at a cosine of 0.98."""
    return near_duplicate_vectors(_table(spark, source_dir, "embeddings"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in sequences of 1024 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"), default_ranks_path())


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, then read the records back: payload size and digest, record type, and what revisits refer to."""
    path = run_folder(spark, "page-archive")
    write_archive(_table(spark, source_dir, "pages"), path)
    return read_archive(spark, path).select(
        record_number(header_field("WARC-Record-ID")).alias("page_id"), "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"), header_field("WARC-Type").alias("record_type"),
        record_number(header_field("WARC-Refers-To")).alias("refers_to"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    judged = judge_quality(_table(spark, source_dir, "documents"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")])


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs."""
    return near_duplicates(_table(spark, source_dir, "documents"), shingle_words=2)


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again."""
    documents = _table(spark, source_dir, "documents")
    encoded = documents.select("doc_id", "text", encode_pieces(F.col("text"), _piece_model()).alias("ids"))
    decoded = encoded.withColumn("decoded", decode_pieces(F.col("ids"), _piece_model()))
    same = F.col("decoded") == F.replace(F.coalesce("text", F.lit("")), F.lit("▁"), F.lit(" "))
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), same.alias("round_trip"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and slot, with equal row counts, along a curve through language, source and length."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, source_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, ["lang", "source", "n_chars"], ["doc_id"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _count_of_kind(number: int) -> Column:
    return F.size(F.filter("personal_data", lambda s: s["kind"] == number)).cast("long")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of each basic kind of personal data in every document, a digest of their spans, and all spans."""
    found = find_personal_data(_table(spark, source_dir, "documents").select("doc_id", "text"))
    basic = F.filter("personal_data", lambda s: s["kind"] < len(BASE_KINDS))
    counts = [_count_of_kind(i).alias(f"n_{name}") for i, name in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(basic), 256).alias("base_sha256"),
                        spans_text(F.col("personal_data")).alias("spans"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item, the first suspects of a leak."""
    return ranked_search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner products."""
    return largest_inner_products(_table(spark, source_dir, "embeddings"))


def document_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    return align_tokenizers(_table(spark, source_dir, "documents"), default_ranks_path(), _piece_model())
