import pytest

from pyspark.sql import functions as F
from docweave.plans import reports as R


def test_averages_are_rounded_once(spark):
    rows = spark.createDataFrame([("250114.99", 24_999), ("-1.01", 2), (None, 3)], "t string, n long").withColumn("t", F.col("t").cast("decimal(38,2)")).select(
        R._average_money("t", "n"))
    assert [None if r[0] is None else str(r[0]) for r in rows.collect()] == ["10.00", "-0.51", None]
