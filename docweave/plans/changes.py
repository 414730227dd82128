"""Writes, upserts, diffs and change-feed jobs on the customer master and the order-line documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import cdc
from docweave.operators import changes as ch
from docweave.operators import documents as docs
from docweave.operators.bulk import write_json_text
from docweave.session import run_folder
from docweave.sources.tables import ACCOUNT_COLUMNS, Sources

KEY = ["customer_code"]
ACCOUNT_VALUES = [c for c in ACCOUNT_COLUMNS if c != "customer_code"]


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write the next state of a table to a new location and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def account_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's customer master upserted into the previous snapshot; city, contact and country updated on conflicts."""
    src = Sources(spark, source_dir)
    nxt = ch.upsert(src.accounts_prev, src.accounts, KEY, ["city", "contact_name", "country"])
    return _written(nxt, run_folder(spark, "account-upsert"))


def account_insert_ignore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Only customers with new keys inserted; existing rows untouched."""
    src = Sources(spark, source_dir)
    return _written(ch.insert_ignore(src.accounts_prev, src.accounts, KEY), run_folder(spark, "account-insert"))


def account_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole customer rows inserted or replaced by key."""
    src = Sources(spark, source_dir)
    return _written(ch.replace(src.accounts_prev, src.accounts, KEY), run_folder(spark, "account-replace"))


def account_upsert_nullsafe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert on (customer_code, country) where null key parts equal each other."""
    src = Sources(spark, source_dir)
    nxt = ch.upsert(src.accounts_prev, src.accounts, ["customer_code", "country"], ["city", "contact_name"],
                    null_safe=True)
    cols = ["customer_code", "country", "company_name", "contact_name", "contact_title", "city", "created_at",
            "action"]
    return _written(nxt.select(*cols), run_folder(spark, "account-upsert-nullsafe"))


def customer_key_assign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric surrogate keys for new customers, continuing after the largest key issued."""
    src = Sources(spark, source_dir)
    return ch.assign_keys(src.accounts_prev, src.accounts, "customer_code", "customer_key")


def new_customer_keys(keys: DataFrame) -> DataFrame:
    """The keys issued in this run, returned to the caller."""
    return keys.filter("is_new").select("customer_code", "customer_key")


def freight_fix_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative freight set to zero; every other row and column unchanged."""
    po = Sources(spark, source_dir).purchase_orders
    nxt = ch.update(po, {"freight": F.lit(0)}, F.col("freight") < 0)
    return _written(nxt, run_folder(spark, "freight-fix"))


def delete_bad_lines(src: Sources, target: str) -> tuple[DataFrame, int]:
    """Remove lines with a non-positive quantity or a negative price; returns (next state, deleted rows)."""
    od = src.order_details
    nxt = _written(ch.delete(od, (F.col("quantity") <= 0) | (F.col("unit_price") < 0)), target)
    return nxt, od.count() - nxt.count()


def bad_line_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines left after deleting those with a non-positive quantity or negative price."""
    out = run_folder(spark, "bad-line-delete")
    nxt, deleted = delete_bad_lines(Sources(spark, source_dir), f"{out}/state")
    spark.createDataFrame([(deleted,)], "deleted long").write.parquet(f"{out}/report")
    return nxt


NEW_ACCOUNT_COLUMNS = ["customer_code", "company_name", "city", "country"]


def account_insert_returning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert new customers with some of their columns; returns the inserted rows as written."""
    src = Sources(spark, source_dir)
    new = src.accounts.join(src.accounts_prev.select(KEY), KEY, "left_anti").select(
        *NEW_ACCOUNT_COLUMNS, F.lit("inserted").alias("action"))
    target = src.accounts_prev.withColumn("action", F.lit("kept"))
    nxt = _written(ch.insert(target, new), run_folder(spark, "account-insert"))
    return ch.output(nxt, ("inserted",), list(ACCOUNT_COLUMNS))


ACCOUNT_INSERT_RETURNING_SQL = """
SELECT customer_code, company_name, CAST(NULL AS VARCHAR) AS contact_name, CAST(NULL AS VARCHAR) AS contact_title,
       city, country, CAST(NULL AS TIMESTAMP) AS created_at
FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM accounts_prev p WHERE p.customer_code = a.customer_code)
"""


def account_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers added, changed or removed between the previous and current snapshots."""
    src = Sources(spark, source_dir)
    return ch.diff(src.accounts_prev, src.accounts, KEY).select("change", *ACCOUNT_COLUMNS)


DIFF_PARTS = ("changed", "added")


def diff_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes and additions of the customer diff applied to the previous snapshot; removals left out."""
    src = Sources(spark, source_dir)
    changes = ch.diff(src.accounts_prev, src.accounts, KEY)
    out = run_folder(spark, "diff-apply")
    nxt = _written(ch.apply_diff(src.accounts_prev, changes, KEY, DIFF_PARTS), f"{out}/state")
    ch.applied_counts(changes, DIFF_PARTS).write.parquet(f"{out}/report")
    return nxt


# ---------------------------------------------------------------- change feed


def change_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state per document id from the versioned change feed; rejected upserts quarantined."""
    events = Sources(spark, source_dir).line_changes
    valid, rejected = cdc.split_events(events)
    rejected.write.parquet(f"{run_folder(spark, 'change-latest')}/quarantine")
    return cdc.latest_state(valid)


def document_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each order-line document with its period of validity; ``cdc.as_of_version`` reads past states.

    The run folder gets the ``rejected`` upserts and the ``history``.
    """
    folder = run_folder(spark, "document-history")
    valid, rejected = cdc.split_events(Sources(spark, source_dir).line_changes)
    rejected.write.parquet(f"{folder}/rejected")
    return _written(cdc.version_history(valid), f"{folder}/history")


def tombstone_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed applied in arrival order with tombstones expiring after 72 hours; resurrections flagged."""
    valid, _ = cdc.split_events(Sources(spark, source_dir).line_changes)
    return cdc.retention_state(valid)


CUTOVER_FROM = "2025-02-01 00:00:00"


def change_cutover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of order-line document ids at the cutover version combined with the change events."""
    src = Sources(spark, source_dir)
    valid, _ = cdc.split_events(src.line_changes)
    cutover = src.line_changes.filter(F.col("source_ts") >= F.lit(CUTOVER_FROM).cast("timestamp_ntz")) \
        .agg(F.min("version")).first()[0]
    write_json_text(spark, {"cutover_version": cutover, "cutover_from": CUTOVER_FROM},
                    f"{run_folder(spark, 'change-cutover')}/manifest")
    snapshot = docs.order_line_documents(src).select(F.col("id").alias("doc_id"))
    return cdc.cutover_state(snapshot, valid, cutover)


DELTA_VERSION = 20250101


def snapshot_delta_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert and delete events at one version from the difference of two customer snapshots."""
    src = Sources(spark, source_dir)
    events = cdc.snapshot_delta(ch.diff(src.accounts_prev, src.accounts, KEY), "customer_code", DELTA_VERSION,
                                ACCOUNT_VALUES)
    out = run_folder(spark, "snapshot-delta")
    stored = _written(events, f"{out}/events")
    cdc.event_bulk_lines(stored, "customers", ACCOUNT_VALUES).select("value").write.text(f"{out}/bulk")
    return stored


def parent_fanout_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line documents to re-index or delete because their customer changed or disappeared."""
    src = Sources(spark, source_dir)
    changed = ch.diff(src.accounts_prev, src.accounts, KEY).filter(F.col("change").isin("changed", "removed"))
    targets = changed.select(
        "customer_code", F.when(F.col("change") == "removed", "delete").otherwise("reindex").alias("action"),
        *[F.when(F.col("change") == "changed", F.col(c)).alias(c) for c in ("company_name", "contact_name",
                                                                              "country")])
    orders = src.purchase_orders.select("order_id", "customer_code").join(targets, "customer_code", "inner")
    products = src.dimension("products", src.products.select("product_id"))
    lines = src.order_details.select("order_id", "product_id").join(products, "product_id", "left_semi") \
        .join(orders, "order_id", "inner")
    return lines.select(F.concat(F.col("order_id").cast("string"), F.lit(":"), F.col("product_id").cast("string"))
                        .alias("id"), "order_id", "product_id", "customer_code", "action", "company_name",
                        "contact_name", "country")


# Reference SQL (DuckDB dialect) stating what each job returns, for tests.

_ACC = "customer_code, company_name, contact_name, contact_title, city, country, created_at"

ACCOUNT_UPSERT_SQL = """
SELECT COALESCE(t.customer_code, i.customer_code),
       CASE WHEN t.customer_code IS NOT NULL THEN t.company_name ELSE i.company_name END,
       CASE WHEN i.customer_code IS NOT NULL THEN i.contact_name ELSE t.contact_name END,
       CASE WHEN t.customer_code IS NOT NULL THEN t.contact_title ELSE i.contact_title END,
       CASE WHEN i.customer_code IS NOT NULL THEN i.city ELSE t.city END,
       CASE WHEN i.customer_code IS NOT NULL THEN i.country ELSE t.country END,
       CASE WHEN t.customer_code IS NOT NULL THEN t.created_at ELSE i.created_at END,
       CASE WHEN t.customer_code IS NOT NULL AND i.customer_code IS NOT NULL THEN 'updated'
            WHEN i.customer_code IS NOT NULL THEN 'inserted' ELSE 'kept' END
FROM accounts_prev t FULL OUTER JOIN accounts i ON t.customer_code = i.customer_code
"""

ACCOUNT_INSERT_IGNORE_SQL = f"""
SELECT {_ACC}, 'kept' FROM accounts_prev
UNION ALL
SELECT {_ACC}, 'inserted' FROM accounts WHERE customer_code NOT IN (SELECT customer_code FROM accounts_prev)
"""

ACCOUNT_REPLACE_SQL = f"""
SELECT {_ACC}, CASE WHEN customer_code IN (SELECT customer_code FROM accounts_prev) THEN 'replaced'
                    ELSE 'inserted' END FROM accounts
UNION ALL
SELECT {_ACC}, 'kept' FROM accounts_prev WHERE customer_code NOT IN (SELECT customer_code FROM accounts)
"""

ACCOUNT_UPSERT_NULLSAFE_SQL = """
SELECT t.customer_code, t.country, t.company_name, i.contact_name, t.contact_title, i.city, t.created_at, 'updated'
FROM accounts_prev t JOIN accounts i
  ON t.customer_code IS NOT DISTINCT FROM i.customer_code AND t.country IS NOT DISTINCT FROM i.country
UNION ALL
SELECT customer_code, country, company_name, contact_name, contact_title, city, created_at, 'inserted' FROM accounts i
WHERE NOT EXISTS (SELECT 1 FROM accounts_prev t WHERE t.customer_code IS NOT DISTINCT FROM i.customer_code
                  AND t.country IS NOT DISTINCT FROM i.country)
UNION ALL
SELECT customer_code, country, company_name, contact_name, contact_title, city, created_at, 'kept' FROM accounts_prev t
WHERE NOT EXISTS (SELECT 1 FROM accounts i WHERE t.customer_code IS NOT DISTINCT FROM i.customer_code
                  AND t.country IS NOT DISTINCT FROM i.country)
"""

CUSTOMER_KEY_ASSIGN_SQL = """
WITH old AS (SELECT DISTINCT customer_code FROM accounts_prev),
new AS (SELECT DISTINCT customer_code FROM accounts WHERE customer_code NOT IN (SELECT customer_code FROM old))
SELECT customer_code, ROW_NUMBER() OVER (ORDER BY customer_code COLLATE C), false FROM old
UNION ALL
SELECT customer_code, (SELECT COUNT(*) FROM old) + ROW_NUMBER() OVER (ORDER BY customer_code COLLATE C), true FROM new
"""

FREIGHT_FIX_UPDATE_SQL = """
SELECT order_id, customer_code, employee_id, order_date, shipped_date, ship_via,
       CASE WHEN freight < 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE freight END, ship_country, updated_at,
       COALESCE(freight < 0, false)
FROM purchase_orders
"""

BAD_LINE_DELETE_SQL = """
SELECT * FROM order_details WHERE NOT COALESCE(quantity <= 0 OR unit_price < 0, false)
"""

_DIFF_SQL = """
WITH d AS (
  SELECT CASE WHEN o.customer_code IS NULL THEN 'added' WHEN n.customer_code IS NULL THEN 'removed'
              WHEN (o.company_name, o.contact_name, o.contact_title, o.city, o.country, o.created_at)
                   IS DISTINCT FROM (n.company_name, n.contact_name, n.contact_title, n.city, n.country, n.created_at)
              THEN 'changed' END AS change,
         CASE WHEN n.customer_code IS NULL THEN o ELSE n END AS r
  FROM accounts_prev o FULL OUTER JOIN accounts n ON o.customer_code = n.customer_code)
"""

ACCOUNT_DIFF_SQL = _DIFF_SQL + """
SELECT change, r.customer_code, r.company_name, r.contact_name, r.contact_title, r.city, r.country, r.created_at
FROM d WHERE change IS NOT NULL
"""

DIFF_APPLY_SQL = _DIFF_SQL + f"""
SELECT {_ACC}, 'kept' FROM accounts_prev
WHERE customer_code NOT IN (SELECT r.customer_code FROM d WHERE change = 'changed')
UNION ALL
SELECT r.customer_code, r.company_name, r.contact_name, r.contact_title, r.city, r.country, r.created_at, change
FROM d WHERE change IN ('changed', 'added')
"""

_VALID_EVENTS_SQL = """
WITH ev AS (SELECT * FROM line_changes
            WHERE op = 'delete' OR (op = 'upsert' AND json_valid(doc) AND json_type(doc::JSON) = 'OBJECT'))
"""

CHANGE_LATEST_STATE_SQL = _VALID_EVENTS_SQL + """
SELECT doc_id, version, op = 'delete' AS deleted, CASE WHEN op = 'upsert' THEN doc END AS doc FROM ev
QUALIFY ROW_NUMBER() OVER (PARTITION BY doc_id
                           ORDER BY version DESC, (op = 'delete') DESC, doc COLLATE C DESC NULLS LAST) = 1
"""

DOCUMENT_HISTORY_SQL = _VALID_EVENTS_SQL + """
, v AS (SELECT doc_id, version, op = 'delete' AS deleted, CASE WHEN op = 'upsert' THEN doc END AS doc, source_ts AS valid_from
        FROM ev QUALIFY ROW_NUMBER() OVER (PARTITION BY doc_id, version
                                           ORDER BY (op = 'delete') DESC, doc COLLATE C DESC NULLS LAST, source_ts) = 1)
SELECT doc_id, version, LEAD(version) OVER w AS next_version, deleted, doc, valid_from, LEAD(valid_from) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY doc_id ORDER BY version)
"""

SNAPSHOT_DELTA_EVENTS_SQL = _DIFF_SQL + """
SELECT r.customer_code AS doc_id, CASE WHEN change = 'removed' THEN 'delete' ELSE 'upsert' END AS op,
       CAST(20250101 AS BIGINT) AS version,
       CASE WHEN change <> 'removed' THEN r.company_name END, CASE WHEN change <> 'removed' THEN r.contact_name END,
       CASE WHEN change <> 'removed' THEN r.contact_title END, CASE WHEN change <> 'removed' THEN r.city END,
       CASE WHEN change <> 'removed' THEN r.country END, CASE WHEN change <> 'removed' THEN r.created_at END
FROM d WHERE change IS NOT NULL
"""

PARENT_FANOUT_REBUILD_SQL = _DIFF_SQL + """
SELECT CAST(l.order_id AS VARCHAR) || ':' || CAST(l.product_id AS VARCHAR), l.order_id, l.product_id,
       o.customer_code, CASE WHEN d.change = 'removed' THEN 'delete' ELSE 'reindex' END,
       CASE WHEN d.change = 'changed' THEN d.r.company_name END, CASE WHEN d.change = 'changed' THEN d.r.contact_name END,
       CASE WHEN d.change = 'changed' THEN d.r.country END
FROM order_details l JOIN purchase_orders o ON o.order_id = l.order_id
JOIN d ON d.r.customer_code = o.customer_code AND d.change IN ('changed', 'removed')
WHERE l.product_id IN (SELECT product_id FROM products)
"""

CHANGE_CUTOVER_SQL = _VALID_EVENTS_SQL + """
, x AS (SELECT MIN(version) AS v FROM line_changes WHERE source_ts >= TIMESTAMP '2025-02-01 00:00:00'),
snap AS (SELECT DISTINCT CAST(d.order_id AS VARCHAR) || ':' || CAST(d.product_id AS VARCHAR) AS doc_id
         FROM order_details d JOIN purchase_orders o ON o.order_id = d.order_id
         JOIN accounts a ON a.customer_code = o.customer_code JOIN products p ON p.product_id = d.product_id),
allv AS (SELECT doc_id, (SELECT v FROM x) AS version, false AS deleted, false AS event FROM snap
         UNION ALL SELECT doc_id, version, op = 'delete', true FROM ev)
SELECT doc_id, version, deleted, CASE WHEN event THEN 'change' ELSE 'snapshot' END FROM allv
QUALIFY ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY version DESC, deleted DESC, event DESC) = 1
"""
