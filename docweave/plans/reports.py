"""Sales reports and listings over the order-management source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.clock import epoch_micros
from docweave.functions.money import exact_line_sales, round_half_up
from docweave.operators import documents as docs
from docweave.operators.positions import with_rank
from docweave.sources.tables import Sources

AS_OF = "2025-01-01 00:00:00"
YEAR_START, YEAR_END = "2023-01-01 00:00:00", "2023-12-31 00:00:00"

# Value segments by total sales (strictly above each threshold) and activity
# status by days since the last order (at most each bound).
SEGMENTS = [(100_000, "Platinum"), (50_000, "Gold"), (10_000, "Silver")]
STATUSES = [(90, "Active"), (180, "At Risk")]


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _average_money(total: str, n: str) -> Column:
    """``total / n`` rounded half-up once, in whole cents."""
    cents = f"(abs(cast({total} as decimal(30,2))) * 200 + {n}) div (2 * {n})"
    return F.expr(f"cast(if({total} < 0, -1, 1) * ({cents}) as decimal(20,0)) / 100").cast("decimal(18,2)")


def customer_360_frame(src: Sources, as_of: str | None = AS_OF) -> DataFrame:
    """Per-customer profile: orders, sales, recency, top category, latest employee, rank, segment, status.

    Recency is measured to ``as_of`` (wall-clock text); ``None`` means the session's current time.
    """
    lines = docs.order_lines(src, staff="inner", categories="inner").withColumn(
        "line_sales", round_half_up(exact_line_sales(), 2, "decimal(38,2)"))
    name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    # Latest order first, then the smaller employee name.
    latest_key = F.struct(F.coalesce(F.lit(0) - epoch_micros(F.col("order_date")),
                                     F.lit(2 ** 62).cast("bigint")).alias("k"), name.alias("name"))
    per_customer = lines.groupBy("customer_code", "company_name", "country").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("line_sales").cast("decimal(38,2)").alias("total_sales"),
        F.max("order_date").alias("last_order_date"),
        F.min(latest_key).alias("__latest"))
    per_category = lines.groupBy("customer_code", "category_name").agg(F.sum("line_sales").alias("s"))
    top_category = per_category.groupBy("customer_code").agg(
        F.min(F.struct(F.col("s").isNull().alias("missing"), (F.lit(0) - F.col("s")).alias("neg"),
                       F.col("category_name").alias("c"))).alias("__top"))
    profile = per_customer.join(top_category, "customer_code", "left")
    now = _ts(as_of) if as_of is not None else F.current_timestamp().cast("timestamp_ntz")
    days = F.datediff(now, F.col("last_order_date"))
    segment = F.when(F.col("total_sales") > SEGMENTS[0][0], SEGMENTS[0][1])
    for bound, label in SEGMENTS[1:]:
        segment = segment.when(F.col("total_sales") > bound, label)
    status = F.when(F.col("days_since") <= STATUSES[0][0], STATUSES[0][1])
    for bound, label in STATUSES[1:]:
        status = status.when(F.col("days_since") <= bound, label)
    shaped = profile.select(
        "customer_code", "company_name", "country", F.col("total_orders").cast("long"), "total_sales",
        _average_money("total_sales", "total_orders").alias("avg_order_value"),
        "last_order_date", days.cast("int").alias("days_since"),
        F.col("__top.c").alias("top_category"), F.col("__latest.name").alias("latest_employee"))
    ranked = with_rank(shaped, [F.col("total_sales").desc(), F.col("customer_code").asc()], ["total_sales"],
                       partition_by=["country"], name="country_rank")
    return ranked.select(
        "customer_code", "company_name", "country", "total_orders", "total_sales", "avg_order_value",
        "last_order_date", "days_since", "top_category", "latest_employee",
        F.col("country_rank").cast("int"), segment.otherwise("Bronze").alias("segment"),
        status.otherwise("Dormant").alias("status"))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profile with value segment and activity status as of 2025-01-01."""
    return customer_360_frame(Sources(spark, source_dir))


def order_subtotal_frame(src: Sources) -> DataFrame:
    """Exact subtotal per order id present in the lines (null when every price is null)."""
    return src.order_details.groupBy("order_id").agg(
        F.sum(exact_line_sales()).cast("decimal(38,4)").alias("subtotal"))


def order_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subtotal per order and whether the order is listed in the shipped-sales summaries."""
    src = Sources(spark, source_dir)
    orders = src.purchase_orders.select("order_id", "shipped_date", F.lit(True).alias("__exists"))
    out = order_subtotal_frame(src).join(orders, "order_id", "left")
    return out.select("order_id", "subtotal", "shipped_date",
                      (F.col("__exists").isNotNull() & F.col("shipped_date").isNotNull()).alias("in_summary"))


def large_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders above 2,500 shipped in 2023 (up to 31 December 00:00), with the company name."""
    src = Sources(spark, source_dir)
    orders = docs.customer_orders(src, staff=None, account_cols=("company_name",)).filter(
        F.col("shipped_date").between(_ts(YEAR_START), _ts(YEAR_END)))
    out = orders.join(order_subtotal_frame(src).filter(F.col("subtotal") > 2500), "order_id", "inner")
    return out.select("order_id", F.col("subtotal").alias("sale_amount"), "company_name", "shipped_date")


def product_sales_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """2023 sales per product and per category, by ship date and by order date."""
    src = Sources(spark, source_dir)
    lines = src.order_details.join(docs.product_dimension(src, "inner"), "product_id", "inner").join(
        src.purchase_orders.select("order_id", "order_date", "shipped_date"), "order_id", "inner")
    bases = F.array(F.struct(F.lit("shipped").alias("basis"), F.col("shipped_date").alias("d")),
                    F.struct(F.lit("ordered").alias("basis"), F.col("order_date").alias("d")))
    dated = lines.select("category_name", "product_name", exact_line_sales().alias("sales"),
                         F.explode(bases).alias("b")).filter(F.col("b.d").between(_ts(YEAR_START), _ts(YEAR_END)))
    rolled = dated.select(F.col("b.basis").alias("basis"), "category_name", "product_name", "sales") \
        .rollup("basis", "category_name", "product_name") \
        .agg(F.sum("sales").cast("decimal(38,4)").alias("sales"), F.grouping_id().alias("gid"))
    return rolled.filter(F.col("gid").isin(0, 1)).select(
        "basis", F.when(F.col("gid") == 0, "product").otherwise("category").alias("level"),
        "category_name", F.when(F.col("gid") == 0, F.col("product_name")).alias("product_name"), "sales")


def active_customers_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with at least one order in 2023 (up to 31 December 00:00)."""
    src = Sources(spark, source_dir)
    orders = src.purchase_orders.filter(F.col("order_date").between(_ts(YEAR_START), _ts(YEAR_END)))
    return src.accounts.join(orders, "customer_code", "left_semi").select(
        "customer_code", "company_name", "city", "country")


def invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide invoice listing: customer, salesperson, shipping, product and extended price per line."""
    src = Sources(spark, source_dir)
    orders = docs.customer_orders(src, staff="inner", account_cols=("company_name", "city", "country"))
    prods = src.dimension("products", src.products.select("product_id", "product_name"))
    lines = src.order_details.join(prods, "product_id", "inner").join(orders, "order_id", "inner")
    return lines.select(
        "order_id", "customer_code", "company_name", "city", "country",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("salesperson"),
        "order_date", "shipped_date", "ship_via", "freight", "product_id", "product_name", "unit_price",
        "quantity", "discount", exact_line_sales().cast("decimal(38,4)").alias("extended_price"))


def product_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current product list and the by-category list, which read the discontinued flag differently."""
    src = Sources(spark, source_dir)
    cats = src.categories.select("category_id", "category_name", F.col("description").alias("category_description"))
    joined = src.products.join(cats, "category_id", "inner")
    cols = ["product_id", "product_name", "category_name", "category_description", "unit_price",
            "units_in_stock", "discontinued"]
    current = joined.filter(F.col("discontinued") == "0").select(F.lit("current").alias("list"), *cols)
    by_category = joined.filter(F.col("discontinued") != "1").select(F.lit("by_category").alias("list"), *cols)
    return current.unionByName(by_category)


def products_above_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products listed above the average list price (a scalar subquery)."""
    products = Sources(spark, source_dir).products
    # Price times count against the sum: exact, where a mean is rounded.
    total = products.agg(F.sum("unit_price").cast("decimal(38,2)")).scalar()
    priced = products.agg(F.count("unit_price").cast("decimal(18,0)")).scalar()
    return products.filter(F.col("unit_price") * priced > total).select("product_id", "product_name", "unit_price")


def contact_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (city, company, contact) triples from the current and previous customer snapshots."""
    src = Sources(spark, source_dir)
    cols = ["city", "company_name", "contact_name"]
    return src.accounts.select(*cols).unionByName(src.accounts_prev.select(*cols)).distinct()


def customer_supplier_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct contacts of customers and suppliers by city, each with its role."""
    src = Sources(spark, source_dir)
    cols = ["city", "company_name", "contact_name"]
    return (src.accounts.select(*cols, F.lit("Customers").alias("relationship"))
            .unionByName(src.table("suppliers").select(*cols, F.lit("Suppliers").alias("relationship"))).distinct())


CUSTOMER_SUPPLIER_UNION_SQL = """
SELECT city, company_name, contact_name, 'Customers' AS relationship FROM accounts
UNION
SELECT city, company_name, contact_name, 'Suppliers' FROM suppliers
"""


def customer_identity(accounts: DataFrame, code: Column) -> DataFrame:
    """Table function: the account whose code equals ``code`` as stored (none or one row)."""
    return accounts.where(F.col("customer_code") == code).select("customer_code", "company_name", "contact_name")


def customer_information(spark: SparkSession, source_dir: str) -> DataFrame:
    """The identity table function applied laterally to every customer code referenced by orders."""
    src = Sources(spark, source_dir)
    codes = src.purchase_orders.select(F.col("customer_code").alias("requested")).filter(
        F.col("requested").isNotNull()).distinct()
    applied = codes.lateralJoin(customer_identity(src.accounts, F.col("requested").outer()))
    return applied.select("customer_code", "company_name", "contact_name")


def flat_sales_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight-column flat serving view, its odd column names kept as in the view it copies."""
    src = Sources(spark, source_dir)
    orders = docs.customer_orders(src, staff=None, account_cols=("contact_name",))
    prods = src.dimension("products", src.products.select("product_id", "product_name"))
    lines = src.order_details.join(prods, "product_id", "inner").join(orders, "order_id", "inner")
    return lines.select(
        F.concat(F.col("order_id").cast("string"), F.lit("-"), F.col("product_id").cast("string")).alias("id"),
        "order_id", "order_date", F.col("customer_code").alias("customer_id"), F.lit("USA").alias("country"),
        F.col("contact_name").alias("employee_last_name"), F.col("product_name").alias("product_category"),
        exact_line_sales().cast("double").alias("line_sales"))


# Reference SQL (DuckDB dialect) stating what each job returns, for tests.

CUSTOMER_360_SQL = """
WITH l AS (
  SELECT a.customer_code, a.company_name, a.country, o.order_id, o.order_date, c.category_name,
         s.first_name || ' ' || s.last_name AS employee,
         ROUND(d.unit_price * d.quantity * (1 - CAST(d.discount AS DECIMAL(18,6))), 2) AS line_sales
  FROM order_details d JOIN purchase_orders o ON o.order_id = d.order_id
  JOIN accounts a ON a.customer_code = o.customer_code JOIN staff s ON s.employee_id = o.employee_id
  JOIN products p ON p.product_id = d.product_id JOIN categories c ON c.category_id = p.category_id),
cust AS (SELECT customer_code, company_name, country, COUNT(DISTINCT order_id) AS total_orders,
                CAST(SUM(line_sales) AS DECIMAL(38,2)) AS total_sales, MAX(order_date) AS last_order_date
         FROM l GROUP BY ALL),
cat AS (SELECT customer_code, category_name, SUM(line_sales) AS s FROM l GROUP BY ALL),
topcat AS (SELECT customer_code, category_name AS top_category FROM cat
           QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_code ORDER BY s DESC, category_name) = 1),
latest AS (SELECT customer_code, employee AS latest_employee FROM l
           QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_code ORDER BY order_date DESC NULLS LAST, employee) = 1)
SELECT c.customer_code, company_name, country, total_orders, total_sales,
       CAST(sign(total_sales) * ((abs(CAST(total_sales * 100 AS HUGEINT)) * 2 + total_orders) // (2 * total_orders))
            / 100 AS DECIMAL(18,2)) AS avg_order_value, last_order_date,
       CAST(date_diff('day', CAST(last_order_date AS DATE), DATE '2025-01-01') AS INT) AS days_since,
       top_category, latest_employee,
       CAST(RANK() OVER (PARTITION BY country ORDER BY total_sales DESC) AS INT) AS country_rank,
       CASE WHEN total_sales > 100000 THEN 'Platinum' WHEN total_sales > 50000 THEN 'Gold'
            WHEN total_sales > 10000 THEN 'Silver' ELSE 'Bronze' END AS segment,
       CASE WHEN days_since <= 90 THEN 'Active' WHEN days_since <= 180 THEN 'At Risk' ELSE 'Dormant' END AS status
FROM cust c JOIN topcat USING (customer_code) JOIN latest USING (customer_code)
"""

_SUBTOTAL_SQL = """
WITH sub AS (SELECT order_id,
                    CAST(SUM(unit_price * quantity * (1 - CAST(discount AS DECIMAL(18,6)))) AS DECIMAL(38,4)) AS subtotal
             FROM order_details GROUP BY order_id)
"""

ORDER_SUBTOTALS_SQL = _SUBTOTAL_SQL + """
SELECT s.order_id, s.subtotal, o.shipped_date, (o.order_id IS NOT NULL AND o.shipped_date IS NOT NULL) AS in_summary
FROM sub s LEFT JOIN purchase_orders o ON o.order_id = s.order_id
"""

LARGE_ORDERS_SQL = _SUBTOTAL_SQL + """
SELECT o.order_id, s.subtotal AS sale_amount, a.company_name, o.shipped_date
FROM purchase_orders o JOIN accounts a ON a.customer_code = o.customer_code JOIN sub s ON s.order_id = o.order_id
WHERE s.subtotal > 2500 AND o.shipped_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
"""

PRODUCT_SALES_PERIOD_SQL = """
WITH l AS (SELECT c.category_name, p.product_name, o.order_date, o.shipped_date,
                  d.unit_price * d.quantity * (1 - CAST(d.discount AS DECIMAL(18,6))) AS sales
           FROM order_details d JOIN purchase_orders o ON o.order_id = d.order_id
           JOIN products p ON p.product_id = d.product_id JOIN categories c ON c.category_id = p.category_id),
b AS (SELECT 'shipped' AS basis, * FROM l
      WHERE shipped_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      UNION ALL
      SELECT 'ordered', * FROM l
      WHERE order_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00')
SELECT basis, 'product' AS level, category_name, product_name, CAST(SUM(sales) AS DECIMAL(38,4)) AS sales
FROM b GROUP BY ALL
UNION ALL
SELECT basis, 'category', category_name, NULL, CAST(SUM(sales) AS DECIMAL(38,4)) FROM b GROUP BY basis, category_name
"""

ACTIVE_CUSTOMERS_PERIOD_SQL = """
SELECT customer_code, company_name, city, country FROM accounts a
WHERE EXISTS (SELECT 1 FROM purchase_orders o WHERE o.customer_code = a.customer_code
              AND o.order_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00')
"""

INVOICE_LINES_SQL = """
SELECT o.order_id, a.customer_code, a.company_name, a.city, a.country, s.first_name || ' ' || s.last_name AS salesperson,
       o.order_date, o.shipped_date, o.ship_via, o.freight, d.product_id, p.product_name, d.unit_price, d.quantity,
       d.discount, CAST(d.unit_price * d.quantity * (1 - CAST(d.discount AS DECIMAL(18,6))) AS DECIMAL(38,4))
FROM order_details d JOIN purchase_orders o ON o.order_id = d.order_id
JOIN accounts a ON a.customer_code = o.customer_code JOIN staff s ON s.employee_id = o.employee_id
JOIN products p ON p.product_id = d.product_id
"""

PRODUCT_LIST_SQL = """
SELECT 'current' AS list, product_id, product_name, category_name, c.description, unit_price, units_in_stock, discontinued
FROM products p JOIN categories c USING (category_id) WHERE discontinued = '0'
UNION ALL
SELECT 'by_category', product_id, product_name, category_name, c.description, unit_price, units_in_stock, discontinued
FROM products p JOIN categories c USING (category_id) WHERE discontinued <> '1'
"""

PRODUCTS_ABOVE_AVERAGE_SQL = """
SELECT product_id, product_name, unit_price FROM products WHERE unit_price > (SELECT AVG(unit_price) FROM products)
"""

CONTACT_DIRECTORY_SQL = """
SELECT city, company_name, contact_name FROM accounts
UNION
SELECT city, company_name, contact_name FROM accounts_prev
"""

CUSTOMER_INFORMATION_SQL = """
SELECT a.customer_code, a.company_name, a.contact_name FROM accounts a
WHERE a.customer_code IN (SELECT customer_code FROM purchase_orders WHERE customer_code IS NOT NULL)
"""

FLAT_SALES_VIEW_SQL = """
SELECT CAST(d.order_id AS VARCHAR) || '-' || CAST(d.product_id AS VARCHAR) AS id, o.order_id, o.order_date,
       o.customer_code AS customer_id, 'USA' AS country, a.contact_name AS employee_last_name,
       p.product_name AS product_category,
       CAST(d.unit_price * d.quantity * (1 - CAST(d.discount AS DECIMAL(18,6))) AS DOUBLE) AS line_sales
FROM order_details d JOIN purchase_orders o ON o.order_id = d.order_id
JOIN accounts a ON a.customer_code = o.customer_code JOIN products p ON p.product_id = d.product_id
"""
