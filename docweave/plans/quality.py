"""Quality, quarantine and reconciliation jobs over the order-management source."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.money import exact_line_sales, round_half_up
from docweave.operators import documents as docs
from docweave.operators import quality as q
from docweave.session import kept_folder, run_folder
from docweave.sources.tables import Sources


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine tests of the order-line document set: checked, failed and passed per test."""
    src = Sources(spark, source_dir)
    return q.document_suite(docs.order_line_documents(src), source_lines=docs.count_order_lines(src))


def required_field_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line documents lacking each field the serving contract requires."""
    spec = docs.order_line_spec()
    documents = docs.order_line_documents(Sources(spark, source_dir))
    return q.required_fields(documents, spec.required_fields())


def row_rules_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line breaking a value rule, with the names of the rules it breaks."""
    od = Sources(spark, source_dir).order_details
    return q.row_rule_failures(od, q.order_line_rules())


SCHEMA_RULES = {
    "purchase_orders": [q.PrimaryKey(("order_id",))],
    "order_details": [q.PrimaryKey(("order_id", "product_id")), q.NotNull("unit_price"),
                      q.Check("unit_price >= 0"), q.Check("quantity > 0"), q.Check("discount between 0 and 1")],
    "accounts": [q.PrimaryKey(("customer_code",)), q.MaxLength("company_name", 40),
                 q.MaxLength("contact_name", 30)],
    "products": [q.PrimaryKey(("product_id",)), q.NotNull("product_name"), q.Check("unit_price >= 0"),
                 q.Check("units_in_stock >= 0"), q.Check("units_on_order >= 0"), q.Check("reorder_level >= 0")],
}


def schema_rules_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared primary-key, not-null, length and check rules counted per table."""
    src = Sources(spark, source_dir)
    return _union([q.schema_rule_counts(t, src.table(t), rules) for t, rules in SCHEMA_RULES.items()])


QUARANTINE_REASONS = ("bad_order_id", "bad_product_id", "missing_price", "negative_price", "bad_quantity",
                      "bad_discount", "orphan_order", "unknown_product")


def flag_order_lines(src: Sources) -> DataFrame:
    """Order lines with the array of reasons that keep each from loading."""
    od = src.order_details
    orders = src.purchase_orders.select("order_id").withColumn("__order", F.lit(True))
    prods = src.dimension("products", src.products.select("product_id").withColumn("__product", F.lit(True)))
    flagged = od.join(orders, "order_id", "left").join(prods, "product_id", "left")
    checks = [
        ("bad_order_id", F.col("order_id") <= 0),
        ("bad_product_id", F.col("product_id") <= 0),
        ("missing_price", F.col("unit_price").isNull()),
        ("negative_price", F.col("unit_price") < 0),
        ("bad_quantity", F.col("quantity") <= 0),
        ("bad_discount", ~F.col("discount").between(0, 1)),
        ("orphan_order", F.col("__order").isNull()),
        ("unknown_product", F.col("__product").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]))
    return flagged.select(*od.columns, reasons.alias("reasons"))


def quarantine_order_lines(src: Sources, target: str, quarantine: str) -> DataFrame:
    """Write loadable lines to ``target`` and rejected ones with reasons to ``quarantine``; report counts."""
    flagged = flag_order_lines(src)
    flagged.filter(F.size("reasons") == 0).drop("reasons").write.mode("errorifexists").parquet(target)
    flagged.filter(F.size("reasons") > 0).write.mode("errorifexists").parquet(quarantine)
    spark = src.spark
    loaded = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows"))
    rejected = spark.read.parquet(quarantine)
    by_reason = rejected.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"))
    rej_total = rejected.agg(F.count(F.lit(1)).alias("rows"))
    attempted = src.order_details.agg(F.count(F.lit(1)).alias("rows"))  # of the source, so lost rows show
    none = F.lit(None).cast("string")
    return _union([
        attempted.select(F.lit("attempted").alias("metric"), none.alias("reason"), "rows"),
        loaded.select(F.lit("loaded").alias("metric"), none.alias("reason"), "rows"),
        rej_total.select(F.lit("rejected").alias("metric"), none.alias("reason"), "rows"),
        by_reason.select(F.lit("rejected").alias("metric"), "reason", "rows"),
    ]).select("metric", "reason", F.col("rows").cast("long"))


def quarantine_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loadable and rejected order lines, reported as attempted, loaded and rejected by reason."""
    out = run_folder(spark, "quarantine-split")
    return quarantine_order_lines(Sources(spark, source_dir), f"{out}/loaded", f"{out}/quarantine")


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary and secondary key values held by several rows, exact repeats told from conflicts."""
    src = Sources(spark, source_dir)
    return _union([
        q.duplicate_keys("order_details_pk", src.order_details, [F.col("order_id"), F.col("product_id")]),
        q.duplicate_keys("accounts_code_normalized", src.accounts, [F.upper(F.trim(F.col("customer_code")))]),
        q.duplicate_keys("products_name", src.products, [F.col("product_name")]),
    ])


RELATIONSHIPS = [
    ("order_details", "order_id", "purchase_orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("purchase_orders", "customer_code", "accounts", "customer_code"),
    ("purchase_orders", "employee_id", "staff", "employee_id"),
    ("products", "category_id", "categories", "category_id"),
    ("categories", "parent_id", "categories", "category_id"),
    ("staff", "reports_to", "staff", "employee_id"),
]


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose non-null reference finds no parent, per declared relationship."""
    src = Sources(spark, source_dir)
    return _union([q.orphan_counts(f"{c}.{cc} -> {p}.{pc}", src.table(c), cc, src.table(p), pc)
                   for c, cc, p, pc in RELATIONSHIPS])


JOINS = [
    ("order_details -> purchase_orders", "order_details", "order_id", "purchase_orders", "order_id"),
    ("order_details -> products", "order_details", "product_id", "products", "product_id"),
    ("purchase_orders -> accounts", "purchase_orders", "customer_code", "accounts", "customer_code"),
    ("purchase_orders -> staff", "purchase_orders", "employee_id", "staff", "employee_id"),
]


def join_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of each join of the document build."""
    src = Sources(spark, source_dir)
    return _union([q.join_profile(name, src.table(lt), lk, src.table(rt), rk) for name, lt, lk, rt, rk in JOINS])


CASTS = [
    ("purchase_orders", "order_id", "int", "bigint"),
    ("purchase_orders", "order_date", "date", "timestamp_ntz"),
    ("purchase_orders", "freight", "float", "decimal(18,2)"),
    ("order_details", "unit_price", "double", "decimal(18,2)"),
    ("order_details", "quantity", "int", "bigint"),
]


def lossiness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source values that would change when cast to the document's target type."""
    src = Sources(spark, source_dir)
    return _union([q.cast_changes(f"{t}.{c}", src.table(t), c, target, back) for t, c, target, back in CASTS])


JOIN_KEYS = ("order_details.order_id", "order_details.product_id", "purchase_orders.customer_code",
             "purchase_orders.employee_id", "products.category_id")


def lineage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perturbation test of every order-line field's declared source columns, and of the keys that the tables are joined by."""
    src, spec = Sources(spark, source_dir), docs.order_line_spec()
    declared = q.lineage_audit(docs.order_lines(src), spec, docs.SOURCE_COLUMNS)
    return declared.unionByName(q.key_audit(src, lambda s: docs.order_lines(s, customers="left"), spec, JOIN_KEYS))


def ensure_no_opaque_lineage(audit: DataFrame) -> None:
    """Fail when a field's lineage is opaque or it depends on an undeclared column."""
    bad = audit.filter(F.col("verdict").isin("opaque", "undeclared")).select("field", "verdict").collect()
    if bad:
        raise ValueError(f"lineage problems: {[tuple(r) for r in bad]}")


def _fmt_ts(c):
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def reconciliation_checks(src: Sources) -> DataFrame:
    """(check_name, source_value, target_value) for counts, revenue and order-date bounds."""
    counts = [("customers", "accounts"), ("orders", "purchase_orders"), ("order_details", "order_details"),
              ("products", "products"), ("categories", "categories"), ("employees", "staff")]
    parts = [src.table(t).agg(F.count(F.lit(1)).cast("string").alias("source_value"))
             .select(F.lit(name).alias("check_name"), "source_value") for name, t in counts]
    lines = src.order_details.join(src.purchase_orders.select("order_id"), "order_id", "inner")
    parts.append(lines.agg(round_half_up(F.sum(exact_line_sales()), 2, "decimal(38,2)").cast("string")
                           .alias("source_value")).select(F.lit("total_line_sales").alias("check_name"),
                                                          "source_value"))
    po = src.purchase_orders
    parts.append(po.agg(_fmt_ts(F.min("order_date")).alias("source_value"))
                 .select(F.lit("min_order_date").alias("check_name"), "source_value"))
    parts.append(po.agg(_fmt_ts(F.max("order_date")).alias("source_value"))
                 .select(F.lit("max_order_date").alias("check_name"), "source_value"))
    source = _union(parts)
    d = docs.order_line_documents(src)
    target = d.agg(
        F.count_distinct("orderId").cast("string").alias("orders"),
        F.count(F.lit(1)).cast("string").alias("order_details"),
        round_half_up(F.sum(F.col("lineSales").cast("decimal(38,12)")), 2, "decimal(38,2)").cast("string")
        .alias("total_line_sales"),
        _fmt_ts(F.min("orderDate")).alias("min_order_date"),
        _fmt_ts(F.max("orderDate")).alias("max_order_date"),
    ).selectExpr("stack(5, 'orders', orders, 'order_details', order_details, 'total_line_sales', "
                 "total_line_sales, 'min_order_date', min_order_date, 'max_order_date', max_order_date) "
                 "as (check_name, target_value)")
    return source.join(target, "check_name", "left")


def stored_figures(spark: SparkSession, history: str) -> DataFrame | None:
    """``(check_name, expected)`` of the newest run that left its figures, if any did."""
    try:
        runs = spark.read.parquet(f"{history}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = runs.agg(F.max("taken_at")).first()[0]
    return runs.where(F.col("taken_at") == newest).select("check_name", F.col("source_value").alias("expected"))


def reconcile_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciliation checks of the source compared with the order-line document set.

    Each run leaves its figures to the next one over the same source.  The run folder gets
    the ``differences``: figures that are not those of the run before.
    """
    folder, history = run_folder(spark, "reconciliation"), kept_folder(spark, "reconciliation", source_dir)
    reconciliation_checks(Sources(spark, source_dir)).write.parquet(f"{folder}/figures")
    checks = spark.read.parquet(f"{folder}/figures")
    expected = stored_figures(spark, history)
    if expected is not None:
        compare_with_baseline(checks, expected).write.parquet(f"{folder}/differences")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    checks.withColumn("taken_at", F.lit(stamp)).write.parquet(f"{history}/{stamp}")
    return checks.select("check_name", "source_value", "target_value",
                         F.when(F.col("target_value").isNotNull(),
                                F.col("source_value") == F.col("target_value")).alias("matches"))


def compare_with_baseline(checks: DataFrame, baseline: DataFrame) -> DataFrame:
    """Checks that differ from stored baseline figures ``(check_name, expected)``."""
    joined = checks.join(baseline, "check_name", "full_outer")
    return joined.filter(~F.col("source_value").eqNullSafe(F.col("expected")))


# Reference SQL (DuckDB dialect) stating what each job returns, for tests.

ROW_RULES_CHECK_SQL = """
SELECT * FROM (
  SELECT order_id, product_id, unit_price, quantity, discount,
         list_filter([CASE WHEN order_id <= 0 THEN 'order_id_positive' END,
                      CASE WHEN product_id <= 0 THEN 'product_id_positive' END,
                      CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 'unit_price_non_negative' END,
                      CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
                      CASE WHEN discount < 0 OR discount > 1 THEN 'discount_range' END], lambda x: x IS NOT NULL) AS failed
  FROM order_details) WHERE len(failed) > 0
"""

SCHEMA_RULES_CHECK_SQL = """
WITH po AS (SELECT order_id, COUNT(*) OVER (PARTITION BY order_id) AS n FROM purchase_orders),
od AS (SELECT *, COUNT(*) OVER (PARTITION BY order_id, product_id) AS n FROM order_details),
ac AS (SELECT *, COUNT(*) OVER (PARTITION BY customer_code) AS n FROM accounts),
pr AS (SELECT *, COUNT(*) OVER (PARTITION BY product_id) AS n FROM products)
SELECT 'purchase_orders', 'pk(order_id)', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL OR n > 1) FROM po
UNION ALL SELECT 'order_details', 'pk(order_id, product_id)', COUNT(*),
  COUNT(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR n > 1) FROM od
UNION ALL SELECT 'order_details', 'not_null(unit_price)', COUNT(*), COUNT(*) FILTER (WHERE unit_price IS NULL) FROM od
UNION ALL SELECT 'order_details', 'check(unit_price >= 0)', COUNT(*), COUNT(*) FILTER (WHERE unit_price < 0) FROM od
UNION ALL SELECT 'order_details', 'check(quantity > 0)', COUNT(*), COUNT(*) FILTER (WHERE quantity <= 0) FROM od
UNION ALL SELECT 'order_details', 'check(discount between 0 and 1)', COUNT(*),
  COUNT(*) FILTER (WHERE NOT (discount BETWEEN 0 AND 1)) FROM od
UNION ALL SELECT 'accounts', 'pk(customer_code)', COUNT(*), COUNT(*) FILTER (WHERE customer_code IS NULL OR n > 1) FROM ac
UNION ALL SELECT 'accounts', 'length(company_name <= 40)', COUNT(*), COUNT(*) FILTER (WHERE length(company_name) > 40) FROM ac
UNION ALL SELECT 'accounts', 'length(contact_name <= 30)', COUNT(*), COUNT(*) FILTER (WHERE length(contact_name) > 30) FROM ac
UNION ALL SELECT 'products', 'pk(product_id)', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL OR n > 1) FROM pr
UNION ALL SELECT 'products', 'not_null(product_name)', COUNT(*), COUNT(*) FILTER (WHERE product_name IS NULL) FROM pr
UNION ALL SELECT 'products', 'check(unit_price >= 0)', COUNT(*), COUNT(*) FILTER (WHERE unit_price < 0) FROM pr
UNION ALL SELECT 'products', 'check(units_in_stock >= 0)', COUNT(*), COUNT(*) FILTER (WHERE units_in_stock < 0) FROM pr
UNION ALL SELECT 'products', 'check(units_on_order >= 0)', COUNT(*), COUNT(*) FILTER (WHERE units_on_order < 0) FROM pr
UNION ALL SELECT 'products', 'check(reorder_level >= 0)', COUNT(*), COUNT(*) FILTER (WHERE reorder_level < 0) FROM pr
"""

QUARANTINE_SPLIT_SQL = """
WITH r AS (
  SELECT list_filter([CASE WHEN d.order_id <= 0 THEN 'bad_order_id' END,
                      CASE WHEN d.product_id <= 0 THEN 'bad_product_id' END,
                      CASE WHEN d.unit_price IS NULL THEN 'missing_price' END,
                      CASE WHEN d.unit_price < 0 THEN 'negative_price' END,
                      CASE WHEN d.quantity <= 0 THEN 'bad_quantity' END,
                      CASE WHEN d.discount < 0 OR d.discount > 1 THEN 'bad_discount' END,
                      CASE WHEN NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = d.order_id)
                           THEN 'orphan_order' END,
                      CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id)
                           THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS reasons
  FROM order_details d)
SELECT 'attempted' AS metric, NULL AS reason, COUNT(*) AS rows FROM r
UNION ALL SELECT 'loaded', NULL, COUNT(*) FILTER (WHERE len(reasons) = 0) FROM r
UNION ALL SELECT 'rejected', NULL, COUNT(*) FILTER (WHERE len(reasons) > 0) FROM r
UNION ALL SELECT 'rejected', reason, COUNT(*) FROM (SELECT unnest(reasons) AS reason FROM r) GROUP BY reason
"""

DUPLICATE_KEYS_SQL = """
SELECT 'order_details_pk' AS check_name, CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) AS key_text,
       COUNT(*) AS rows, COUNT(DISTINCT (order_id, product_id, unit_price, quantity, discount)) AS distinct_rows
FROM order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL
SELECT 'accounts_code_normalized', upper(trim(customer_code, ' ')), COUNT(*),
       COUNT(DISTINCT (customer_code, company_name, contact_name, contact_title, city, country, created_at))
FROM accounts WHERE customer_code IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL
SELECT 'products_name', product_name, COUNT(*),
       COUNT(DISTINCT (product_id, product_name, supplier_id, category_id, unit_price, units_in_stock, units_on_order,
                       reorder_level, discontinued, catalog_xml))
FROM products WHERE product_name IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'order_details.order_id -> purchase_orders.order_id', COUNT(*),
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL)),
       COUNT(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL))
FROM order_details WHERE order_id IS NOT NULL
UNION ALL
SELECT 'order_details.product_id -> products.product_id', COUNT(*),
       COUNT(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)),
       COUNT(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
FROM order_details WHERE product_id IS NOT NULL
UNION ALL
SELECT 'purchase_orders.customer_code -> accounts.customer_code', COUNT(*),
       COUNT(*) FILTER (WHERE customer_code NOT IN (SELECT customer_code FROM accounts WHERE customer_code IS NOT NULL)),
       COUNT(DISTINCT customer_code) FILTER (WHERE customer_code NOT IN (SELECT customer_code FROM accounts WHERE customer_code IS NOT NULL))
FROM purchase_orders WHERE customer_code IS NOT NULL
UNION ALL
SELECT 'purchase_orders.employee_id -> staff.employee_id', COUNT(*),
       COUNT(*) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM staff WHERE employee_id IS NOT NULL)),
       COUNT(DISTINCT employee_id) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM staff WHERE employee_id IS NOT NULL))
FROM purchase_orders WHERE employee_id IS NOT NULL
UNION ALL
SELECT 'products.category_id -> categories.category_id', COUNT(*),
       COUNT(*) FILTER (WHERE category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)),
       COUNT(DISTINCT category_id) FILTER (WHERE category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL))
FROM products WHERE category_id IS NOT NULL
UNION ALL
SELECT 'categories.parent_id -> categories.category_id', COUNT(*),
       COUNT(*) FILTER (WHERE parent_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)),
       COUNT(DISTINCT parent_id) FILTER (WHERE parent_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL))
FROM categories WHERE parent_id IS NOT NULL
UNION ALL
SELECT 'staff.reports_to -> staff.employee_id', COUNT(*),
       COUNT(*) FILTER (WHERE reports_to NOT IN (SELECT employee_id FROM staff WHERE employee_id IS NOT NULL)),
       COUNT(DISTINCT reports_to) FILTER (WHERE reports_to NOT IN (SELECT employee_id FROM staff WHERE employee_id IS NOT NULL))
FROM staff WHERE reports_to IS NOT NULL
"""

LOSSINESS_REPORT_SQL = """
SELECT 'purchase_orders.order_id', 'int', COUNT(order_id),
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND TRY_CAST(order_id AS INT) IS NULL) FROM purchase_orders
UNION ALL SELECT 'purchase_orders.order_date', 'date', COUNT(order_date),
       COUNT(*) FILTER (WHERE CAST(CAST(order_date AS DATE) AS TIMESTAMP) <> order_date) FROM purchase_orders
UNION ALL SELECT 'purchase_orders.freight', 'float', COUNT(freight),
       COUNT(*) FILTER (WHERE TRY_CAST(CAST(freight AS FLOAT) AS DECIMAL(18,2)) IS DISTINCT FROM freight
                        AND freight IS NOT NULL) FROM purchase_orders
UNION ALL SELECT 'order_details.unit_price', 'double', COUNT(unit_price),
       COUNT(*) FILTER (WHERE TRY_CAST(CAST(unit_price AS DOUBLE) AS DECIMAL(18,2)) IS DISTINCT FROM unit_price
                        AND unit_price IS NOT NULL) FROM order_details
UNION ALL SELECT 'order_details.quantity', 'int', COUNT(quantity),
       COUNT(*) FILTER (WHERE quantity IS NOT NULL AND TRY_CAST(quantity AS INT) IS NULL) FROM order_details
"""

REQUIRED_FIELD_CONTRACT_SQL = """
WITH d AS (
  SELECT d.order_id, d.product_id, a.customer_code, d.unit_price, d.quantity, d.discount
  FROM order_details d JOIN purchase_orders o ON o.order_id = d.order_id
  JOIN accounts a ON a.customer_code = o.customer_code JOIN products p ON p.product_id = d.product_id)
SELECT 'id', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL) FROM d
UNION ALL SELECT 'orderId', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL) FROM d
UNION ALL SELECT 'customer.customerId', COUNT(*), COUNT(*) FILTER (WHERE customer_code IS NULL) FROM d
UNION ALL SELECT 'product.productId', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL) FROM d
UNION ALL SELECT 'unitPrice', COUNT(*), COUNT(*) FILTER (WHERE unit_price IS NULL) FROM d
UNION ALL SELECT 'quantity', COUNT(*), COUNT(*) FILTER (WHERE quantity IS NULL) FROM d
UNION ALL SELECT 'discount', COUNT(*), COUNT(*) FILTER (WHERE discount IS NULL) FROM d
UNION ALL SELECT 'lineSales', COUNT(*),
  COUNT(*) FILTER (WHERE unit_price IS NULL OR quantity IS NULL OR discount IS NULL) FROM d
"""

JOIN_REPORT_SQL = """
WITH p1 AS (SELECT 'order_details -> purchase_orders' AS join_name,
              (SELECT COUNT(*) FROM order_details) AS left_rows, (SELECT COUNT(*) FROM purchase_orders) AS right_rows,
              (SELECT COUNT(*) FROM order_details l JOIN purchase_orders r ON l.order_id = r.order_id) AS output_rows,
              (SELECT COUNT(*) FROM order_details l WHERE NOT EXISTS
                 (SELECT 1 FROM purchase_orders r WHERE r.order_id = l.order_id)) AS left_unmatched,
              (SELECT COUNT(*) FROM purchase_orders r WHERE NOT EXISTS
                 (SELECT 1 FROM order_details l WHERE r.order_id = l.order_id)) AS right_unmatched,
              (SELECT COUNT(*) FROM (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL
                                     GROUP BY 1 HAVING COUNT(*) > 1)) AS right_dup_keys,
              (SELECT COALESCE(MAX(n), 0) FROM (SELECT r.order_id, COUNT(*) AS n FROM purchase_orders r
                 WHERE r.order_id IN (SELECT order_id FROM order_details) GROUP BY 1)) AS max_fanout),
p2 AS (SELECT 'order_details -> products', (SELECT COUNT(*) FROM order_details), (SELECT COUNT(*) FROM products),
              (SELECT COUNT(*) FROM order_details l JOIN products r ON l.product_id = r.product_id),
              (SELECT COUNT(*) FROM order_details l WHERE NOT EXISTS
                 (SELECT 1 FROM products r WHERE r.product_id = l.product_id)),
              (SELECT COUNT(*) FROM products r WHERE NOT EXISTS
                 (SELECT 1 FROM order_details l WHERE r.product_id = l.product_id)),
              (SELECT COUNT(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL
                                     GROUP BY 1 HAVING COUNT(*) > 1)),
              (SELECT COALESCE(MAX(n), 0) FROM (SELECT r.product_id, COUNT(*) AS n FROM products r
                 WHERE r.product_id IN (SELECT product_id FROM order_details) GROUP BY 1))),
p3 AS (SELECT 'purchase_orders -> accounts', (SELECT COUNT(*) FROM purchase_orders), (SELECT COUNT(*) FROM accounts),
              (SELECT COUNT(*) FROM purchase_orders l JOIN accounts r ON l.customer_code = r.customer_code),
              (SELECT COUNT(*) FROM purchase_orders l WHERE NOT EXISTS
                 (SELECT 1 FROM accounts r WHERE r.customer_code = l.customer_code)),
              (SELECT COUNT(*) FROM accounts r WHERE NOT EXISTS
                 (SELECT 1 FROM purchase_orders l WHERE r.customer_code = l.customer_code)),
              (SELECT COUNT(*) FROM (SELECT customer_code FROM accounts WHERE customer_code IS NOT NULL
                                     GROUP BY 1 HAVING COUNT(*) > 1)),
              (SELECT COALESCE(MAX(n), 0) FROM (SELECT r.customer_code, COUNT(*) AS n FROM accounts r
                 WHERE r.customer_code IN (SELECT customer_code FROM purchase_orders) GROUP BY 1))),
p4 AS (SELECT 'purchase_orders -> staff', (SELECT COUNT(*) FROM purchase_orders), (SELECT COUNT(*) FROM staff),
              (SELECT COUNT(*) FROM purchase_orders l JOIN staff r ON l.employee_id = r.employee_id),
              (SELECT COUNT(*) FROM purchase_orders l WHERE NOT EXISTS
                 (SELECT 1 FROM staff r WHERE r.employee_id = l.employee_id)),
              (SELECT COUNT(*) FROM staff r WHERE NOT EXISTS
                 (SELECT 1 FROM purchase_orders l WHERE r.employee_id = l.employee_id)),
              (SELECT COUNT(*) FROM (SELECT employee_id FROM staff WHERE employee_id IS NOT NULL
                                     GROUP BY 1 HAVING COUNT(*) > 1)),
              (SELECT COALESCE(MAX(n), 0) FROM (SELECT r.employee_id, COUNT(*) AS n FROM staff r
                 WHERE r.employee_id IN (SELECT employee_id FROM purchase_orders) GROUP BY 1)))
SELECT * FROM p1 UNION ALL SELECT * FROM p2 UNION ALL SELECT * FROM p3 UNION ALL SELECT * FROM p4
"""

RECONCILE_BASELINE_SQL = """
WITH docs AS (
  SELECT d.order_id, o.order_date,
         d.unit_price * d.quantity * (1 - CAST(d.discount AS DECIMAL(18,6))) AS sales
  FROM order_details d JOIN purchase_orders o ON o.order_id = d.order_id
  JOIN accounts a ON a.customer_code = o.customer_code JOIN products p ON p.product_id = d.product_id),
src AS (
  SELECT 'customers' AS check_name, CAST((SELECT COUNT(*) FROM accounts) AS VARCHAR) AS source_value
  UNION ALL SELECT 'orders', CAST((SELECT COUNT(*) FROM purchase_orders) AS VARCHAR)
  UNION ALL SELECT 'order_details', CAST((SELECT COUNT(*) FROM order_details) AS VARCHAR)
  UNION ALL SELECT 'products', CAST((SELECT COUNT(*) FROM products) AS VARCHAR)
  UNION ALL SELECT 'categories', CAST((SELECT COUNT(*) FROM categories) AS VARCHAR)
  UNION ALL SELECT 'employees', CAST((SELECT COUNT(*) FROM staff) AS VARCHAR)
  UNION ALL SELECT 'total_line_sales', CAST(CAST(ROUND((SELECT SUM(d.unit_price * d.quantity *
      (1 - CAST(d.discount AS DECIMAL(18,6)))) FROM order_details d JOIN purchase_orders o ON o.order_id = d.order_id),
      2) AS DECIMAL(38,2)) AS VARCHAR)
  UNION ALL SELECT 'min_order_date', strftime((SELECT MIN(order_date) FROM purchase_orders), '%Y-%m-%d %H:%M:%S')
  UNION ALL SELECT 'max_order_date', strftime((SELECT MAX(order_date) FROM purchase_orders), '%Y-%m-%d %H:%M:%S')),
tgt AS (
  SELECT 'orders' AS check_name, CAST((SELECT COUNT(DISTINCT order_id) FROM docs) AS VARCHAR) AS target_value
  UNION ALL SELECT 'order_details', CAST((SELECT COUNT(*) FROM docs) AS VARCHAR)
  UNION ALL SELECT 'total_line_sales', CAST(CAST(ROUND((SELECT SUM(sales) FROM docs), 2) AS DECIMAL(38,2)) AS VARCHAR)
  UNION ALL SELECT 'min_order_date', strftime((SELECT MIN(order_date) FROM docs), '%Y-%m-%d %H:%M:%S')
  UNION ALL SELECT 'max_order_date', strftime((SELECT MAX(order_date) FROM docs), '%Y-%m-%d %H:%M:%S'))
SELECT check_name, source_value, target_value,
       CASE WHEN target_value IS NULL THEN NULL ELSE source_value = target_value END AS matches
FROM src LEFT JOIN tgt USING (check_name)
"""
