"""Bulk NDJSON files on storage read back as numbered lines.

A bulk file is bounded by the request budget, so each file is read whole
(``wholetext``) by one task and split into lines there; ``posexplode`` numbers
them from 0.  The result has the shape the bulk checks take:
``file_name`` (the file's full path), ``line_no``, ``line``.  A trailing
newline does not make an extra line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True) \
        .select(F.input_file_name().alias("__path"), F.col("value"))
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    lines = files.select("__path", body.alias("__body"), F.posexplode(F.split(body, "\n")).alias("line_no", "line"))
    # A file that is empty gives no lines.
    return lines.filter(~((F.col("line_no") == 0) & (F.length("__body") == 0))) \
        .select(F.col("__path").alias("file_name"), F.col("line_no").cast("long"), "line")
