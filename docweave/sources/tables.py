"""Declared schemas of the order-management source and typed table scans.

Schemas are fixed ahead of time and never inferred: a scan reads with the
declared schema, so a drifted file fails loudly instead of silently changing the
documents built from it.  Parquet scans keep predicate pushdown and column
pruning, so jobs select only the columns they use.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


ACCOUNT_COLUMNS = ("customer_code", "company_name", "contact_name", "contact_title", "city", "country", "created_at")

SCHEMAS: dict[str, T.StructType] = {
    "purchase_orders": _schema(
        ("order_id", T.LongType()), ("customer_code", T.StringType()), ("employee_id", T.LongType()),
        ("order_date", _TS), ("shipped_date", _TS), ("ship_via", T.LongType()), ("freight", _MONEY),
        ("ship_country", T.StringType()), ("updated_at", _TS)),
    "order_details": _schema(
        ("order_id", T.LongType()), ("product_id", T.LongType()), ("unit_price", _MONEY),
        ("quantity", T.LongType()), ("discount", T.DoubleType())),
    "accounts": _schema(*[(c, _TS if c == "created_at" else T.StringType()) for c in ACCOUNT_COLUMNS]),
    "accounts_prev": _schema(*[(c, _TS if c == "created_at" else T.StringType()) for c in ACCOUNT_COLUMNS]),
    "suppliers": _schema(
        ("supplier_id", T.LongType()), *[(c, T.StringType()) for c in (
            "company_name", "contact_name", "contact_title", "city", "country")]),
    "products": _schema(
        ("product_id", T.LongType()), ("product_name", T.StringType()), ("supplier_id", T.LongType()),
        ("category_id", T.LongType()), ("unit_price", _MONEY), ("units_in_stock", T.LongType()),
        ("units_on_order", T.LongType()), ("reorder_level", T.LongType()), ("discontinued", T.StringType()),
        ("catalog_xml", T.StringType())),
    "categories": _schema(
        ("category_id", T.LongType()), ("category_name", T.StringType()), ("description", T.StringType()),
        ("parent_id", T.LongType())),
    "staff": _schema(
        ("employee_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("title", T.StringType()), ("reports_to", T.LongType()), ("hire_date", _TS)),
    "line_changes": _schema(
        ("doc_id", T.StringType()), ("version", T.LongType()), ("op", T.StringType()),
        ("source_ts", _TS), ("arrived_at", _TS), ("doc", T.StringType())),
    "export_lines": _schema(("file_name", T.StringType()), ("line_no", T.LongType()), ("line", T.StringType())),
}

# Upper bounds on the dimension tables that stay small whatever the volume of
# orders.  A dimension is broadcast only after its row count is checked against
# this bound; above it the planner's shuffle join is used instead.
DIMENSION_ROW_BOUNDS = {"products": 200_000, "categories": 10_000, "staff": 100_000}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Sources:
    """Lazily scanned source tables of one folder."""

    spark: SparkSession
    source_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def with_tables(self, **frames: DataFrame) -> Sources:
        """The same sources with some tables replaced."""
        return Sources(self.spark, self.source_dir, {**self._cache, **frames})

    def row_count(self, name: str) -> int:
        """Row count of a source table (a metadata read for Parquet), once per instance."""
        key = f"count:{name}"
        if key not in self._cache:
            self._cache[key] = self.table(name).count()
        return self._cache[key]

    def dimension(self, name: str, frame: DataFrame | None = None) -> DataFrame:
        """``frame`` (default the table) marked for broadcast when table ``name`` is within its row bound.

        ``frame`` must not hold more rows than the table (a projection, or a left
        join to a unique key).  Above the bound joins shuffle instead.
        """
        from pyspark.sql import functions as F

        df = frame if frame is not None else self.table(name)
        return F.broadcast(df) if self.row_count(name) <= DIMENSION_ROW_BOUNDS[name] else df

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return self.table("purchase_orders")

    @cached_property
    def order_details(self) -> DataFrame:
        return self.table("order_details")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def accounts_prev(self) -> DataFrame:
        return self.table("accounts_prev")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def staff(self) -> DataFrame:
        return self.table("staff")

    @cached_property
    def line_changes(self) -> DataFrame:
        return self.table("line_changes")

    @cached_property
    def export_lines(self) -> DataFrame:
        return self.table("export_lines")
