"""Delimited text files loaded into a declared table.

The reader takes the declared schema (no inference), keeps spaces and tabs
inside fields, treats empty fields as nulls and does not interpret quotes.
Lines that do not fit the schema are counted and left out; the count is the
number of text lines minus the number of loaded rows, so no query has to touch
the reader's corrupt-record column alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.operators.bulk import write_json_text

CORRUPT = "_unparsed_line"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|",
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> DataFrame:
    """Rows of the files at ``path`` that parse under ``schema``."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    raw = (spark.read.schema(with_corrupt)
           .option("sep", sep).option("header", "false").option("quote", "")
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("timestampNTZFormat", timestamp_format).option("nullValue", "")
           .csv(path))
    return raw.filter(F.col(CORRUPT).isNull()).select(*schema.names)


def ingest_delimited(spark: SparkSession, path: str, schema: T.StructType, target: str,
                     sep: str = "|") -> tuple[DataFrame, int]:
    """Load the files into ``target`` (Parquet) and return (loaded table, rejected line count).

    Both counts are also written as JSON to ``<target>-counts``.
    """
    read_delimited(spark, path, schema, sep).write.mode("errorifexists").parquet(target)
    loaded = spark.read.parquet(target)
    n_loaded = loaded.count()
    rejected = spark.read.text(path).count() - n_loaded
    write_json_text(spark, {"loaded": n_loaded, "rejected": rejected}, f"{target}-counts")
    return loaded, rejected
