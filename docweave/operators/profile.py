"""Profiles of all columns of several tables, from one read of each table and one shuffle.

Every row is turned into one (column, value) row for each column.  Grouping these by column and
value, partly summed before the shuffle, counts each different value exactly; everything else follows
from the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text_value(name: str, kind: T.DataType) -> Column:
    """The value as text, one text for each different value."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return (F.col(name) + F.lit(0.0)).cast("string")  # turns -0 into 0
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(name).cast("string")


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: rows, nulls, different values, and the smallest and largest value.

    Number columns have their bounds as numbers, all others as text; NaN counts as one value above all others.
    """
    columns, values = [], None
    for table, frame in tables.items():
        fields = frame.schema.fields
        first = len(columns)
        columns += [(first + i, table, f.name, isinstance(f.dataType, T.NumericType)) for i, f in enumerate(fields)]
        own = frame.select(F.posexplode(F.array(*[_text_value(f.name, f.dataType) for f in fields])).alias("at", "value"))
        own = own.select((F.col("at") + first).alias("at"), "value")
        values = own if values is None else values.unionAll(own)
    groups = values.groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.broadcast(spark.createDataFrame(columns, "at int, table_name string, column_name string, number boolean"))
    number = F.when(F.col("number"), F.col("value").try_cast("double"))
    text = F.when(~F.col("number"), F.col("value"))
    found = groups.join(known, "at").groupBy("at").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"), F.min(number).alias("min_number"), F.max(number).alias("max_number"),
        F.min(text).alias("min_text"), F.max(text).alias("max_text"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count")]
    return known.join(found, "at", "left").select(
        "table_name", "column_name", *counts, F.try_divide("null_count", "row_count").cast("double").alias("null_rate"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"), "min_number", "max_number", "min_text", "max_text")
