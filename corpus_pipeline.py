"""From raw documents to packed training sequences, in four stages.

Each stage reads what the one before it wrote.  Documents keep their columns until the
last stage, which gives each document's tokens and where they go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.near_duplicates import near_duplicates
from docweave.llm.packing import pack_documents
from docweave.llm.personal_data import redact
from docweave.llm.quality import judge_quality
from docweave.llm.tokens import default_ranks_path
from docweave.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules together find good."""
    return judge_quality(docs).where("quality.kept").drop("quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by runs of five words; the one with the smallest id.

    Every row takes part under a number of its own, so rows that share an id and differ in their
    texts all stay.  The numbered rows are written first: numbers given while reading could change.
    """
    path = run_folder(spark, "numbered-documents")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows, "__row").select("__row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    kept = (rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(first.alias("first"))
            .select("first.__row"))
    return rows.join(kept, "__row").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new lengths."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The tokens of each document and where they go, in sequences of 1024; ``token_sequences`` puts them together."""
    return pack_documents(docs, default_ranks_path(), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    folder = run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
