"""Snapshot and publication jobs over the source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.operators import documents as docs
from docweave.operators import publish as pub
from docweave.operators.profile import profile_tables
from docweave.operators.references import discover_references
from docweave.session import run_folder
from docweave.sources.snapshot import snapshot_tables
from docweave.sources.tables import Sources

SNAPSHOT_TABLES = ("purchase_orders", "order_details", "accounts", "accounts_prev", "products", "categories",
                   "staff", "line_changes", "export_lines")
SNAPSHOT_INCLUDE = ["dbo/*"]
SNAPSHOT_EXCLUDE = ["dbo/accounts*.contact_*", "dbo/line_changes.doc", "dbo/export_lines"]


def schema_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the tables and columns chosen by include and exclude globs; report what was copied."""
    src = Sources(spark, source_dir)
    tables = {name: src.table(name) for name in SNAPSHOT_TABLES}
    return snapshot_tables(spark, tables, SNAPSHOT_INCLUDE, SNAPSHOT_EXCLUDE, run_folder(spark, "schema-snapshot"))


PROFILED_TABLES = ("purchase_orders", "order_details", "accounts", "staff", "products", "categories", "suppliers")


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, null rates, distinct counts and bounds of every source column, for the data catalog."""
    src = Sources(spark, source_dir)
    return profile_tables(spark, {name: src.table(name) for name in PROFILED_TABLES})


def reference_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which source columns take their values from a column that identifies rows, and how completely."""
    src = Sources(spark, source_dir)
    return discover_references({name: src.table(name) for name in PROFILED_TABLES})


ORDER_LINE_ALIAS = "order-lines"


def index_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the rebuilt order-line documents as a new version behind the serving name.

    The first publish creates the serving name; the rebuild is then published
    as the next version after its checks pass, and the alias history shows the
    previous version kept for rollback.  A rebuild that fails its checks (for
    example an empty one) is not published; the outcomes are returned instead.
    """
    src = Sources(spark, source_dir)
    root = run_folder(spark, "index-publish")
    expected = docs.count_order_lines(src)
    outcomes = [pub.publish(spark, docs.order_line_documents(src), root, ORDER_LINE_ALIAS, expected=expected)
                for _ in range(2)]
    if all(o["action"] == "publish" for o in outcomes):
        return pub.alias_history(spark, root, ORDER_LINE_ALIAS)
    # A rejected rebuild leaves the serving name where it was; report the outcomes instead.
    rows = [(o["alias"], o["version"], o["previous"], o["documents"], None, o["action"]) for o in outcomes]
    return spark.createDataFrame(rows, "alias string, version string, previous string, documents bigint, "
                                       "published_at string, action string")
