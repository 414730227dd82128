"""Glob-filtered snapshots of source tables.

Every column is named ``<schema>/<table>.<column>``.  A column is kept when some
include pattern matches it and no exclude pattern does; a pattern without a
'.' names whole tables.  '*' matches any run of characters (including none),
'?' one character; matching is case-sensitive and covers the whole name.  Each
table with a kept column is copied, all rows, with its kept columns in table
order; the patterns only choose columns, so the copy is one projection per table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def glob_regex(pattern: str) -> re.Pattern:
    parts = [".*" if ch == "*" else "." if ch == "?" else re.escape(ch) for ch in pattern]
    return re.compile("".join(parts), re.DOTALL)


def _matches(pattern: str, table_name: str, column_name: str) -> bool:
    if "." in pattern:
        return glob_regex(pattern).fullmatch(f"{table_name}.{column_name}") is not None
    return glob_regex(pattern).fullmatch(table_name) is not None


def kept_columns(schema_name: str, table: str, columns: list[str], include: list[str],
                 exclude: list[str]) -> list[str]:
    qualified = f"{schema_name}/{table}"
    return [c for c in columns
            if any(_matches(p, qualified, c) for p in include) and not any(_matches(p, qualified, c)
                                                                            for p in exclude)]


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], include: list[str], exclude: list[str],
                    out_dir: str, schema_name: str = "dbo") -> DataFrame:
    """Copy the kept columns of each table to ``out_dir/<table>``; report table, kept columns and rows copied."""
    report = []
    for name, df in tables.items():
        kept = kept_columns(schema_name, name, df.columns, include, exclude)
        if not kept:
            continue
        path = f"{out_dir}/{name}"
        df.select(*kept).write.mode("errorifexists").parquet(path)
        report.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.array(*[F.lit(c) for c in kept]).alias("kept_columns"),
            "row_count"))
    if not report:
        return spark.createDataFrame([], "table_name string, kept_columns array<string>, row_count bigint")
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out
