from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docweave.functions.money import line_sales_double
from docweave.functions.udf import map_rows, sql_function
from docweave.operators import changes as ch
from docweave.operators import search as s


def test_derived_clauses_follow_truth_tables(spark):
    df = spark.createDataFrame([(True, True), (True, False), (False, True), (False, False), (None, True)],
                               "a boolean, b boolean")
    got = [(r[0], r[1], r[2]) for r in df.select(s.xor(F.col("a"), F.col("b")), s.nand(F.col("a"), F.col("b")),
                                                 s.implies(F.col("a"), F.col("b"))).collect()]
    assert got == [(False, False, True), (True, True, False), (True, True, True), (False, True, True),
                   (True, True, True)]


def test_insert_subset_and_output(spark):
    target = spark.createDataFrame([(1, "a", "x")], "k int, v string, w string")
    rows = spark.createDataFrame([(2, "b", "y")], "k int, v string, w string")
    out = ch.insert(target, rows, ["k", "v"]).orderBy("k").collect()
    assert [tuple(r) for r in out] == [(1, "a", "x"), (2, "b", None)]
    state = spark.createDataFrame([(1, "updated"), (2, "kept"), (3, "inserted")], "k int, action string")
    assert sorted(r[0] for r in ch.output(state, ("inserted", "updated"), ["k"]).collect()) == [1, 3]


def test_sql_function_and_map_rows(spark):
    df = spark.createDataFrame([(4.0,), (9.0,)], "x double")
    assert [r[0] for r in df.select(sql_function("sqrt", "x")).collect()] == [2.0, 3.0]
    mapped = map_rows(df, lambda r: {"x": r["x"], "y": r["x"] * 2}, "x double, y double")
    assert sorted(tuple(r) for r in mapped.collect()) == [(4.0, 8.0), (9.0, 18.0)]


def test_line_sales_keep_every_digit(spark):
    prices = spark.createDataFrame([(Decimal("10.01"), 3, 0.12345), (Decimal("1.00"), 1, 0.0), (None, 1, 0.0), (Decimal("1.00"), 2**62, 0.0)],
                                   "unit_price decimal(18,2), quantity long, discount double")
    assert [r[0] for r in prices.select(line_sales_double()).collect()][:3] == [26.3227965, 1.0, None]
