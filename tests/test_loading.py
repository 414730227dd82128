"""Loading behind an alias, publication with rollback, and checks that must fail on planted faults."""

import pytest
from pyspark.sql import functions as F
from docweave.plans import quality as quality_jobs
from docweave.plans.documents import order_line_documents
from docweave.session import kept_folder

GOOD = ['{"index":{"_index":"old","_id":"1"}}', '{"id":"1","totalAmount":5}']
UNMAPPED = ['{"index":{"_id":"2"}}', '{"id":"2","colour":"red"}']


def _lines(spark, *lines):
    return spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no long, line string")


def test_figures_that_differ_from_the_baseline_are_reported(spark):
    checks = spark.createDataFrame([("orders", "5"), ("customers", "2")], "check_name string, source_value string")
    baseline = checks.select("check_name", F.lit("5").alias("expected"))
    differences = quality_jobs.compare_with_baseline(checks, baseline).collect()
    assert [(r["check_name"], r["source_value"], r["expected"]) for r in differences] == [("customers", "2", "5")]


def test_each_reconciliation_is_compared_with_the_one_before(spark, tiny, tmp_path):
    history = kept_folder(spark, "reconciliation", tiny)
    quality_jobs.reconcile_baseline(spark, tiny)
    first = {r.check_name: r.expected for r in quality_jobs.stored_figures(spark, history).collect()}
    quality_jobs.reconcile_baseline(spark, tiny)
    figures = quality_jobs.stored_figures(spark, history)
    assert len(first) == 9 and {r.check_name: r.expected for r in figures.collect()} == first
    assert figures.select("check_name").count() == 9 and quality_jobs.stored_figures(spark, str(tmp_path)) is None
