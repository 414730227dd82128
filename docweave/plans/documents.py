"""Document-building jobs: order-line documents, order documents and their read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.money import exact_line_sales, round_half_up
from docweave.operators import documents as docs
from docweave.sources.tables import Sources


def order_line_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One nested search document per order line (customer, employee and product objects)."""
    return docs.order_line_documents(Sources(spark, source_dir))


def order_documents_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """One document per order of a known customer with its lines nested and its total."""
    return docs.order_documents(Sources(spark, source_dir))


def flatten_order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exported order documents back to line rows with recomputed line sales."""
    return docs.flatten_order_documents(Sources(spark, source_dir).export_lines)


def country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and revenue per customer country, rounded once after an exact sum.

    Products are not joined, so lines of unknown products still count.
    """
    src = Sources(spark, source_dir)
    orders = src.purchase_orders.select("order_id", "customer_code").join(
        src.accounts.select("customer_code", "country"), "customer_code", "inner")
    lines = src.order_details.select("order_id", "unit_price", "quantity", "discount").join(
        orders, "order_id", "inner")
    return lines.groupBy("country").agg(
        F.count_distinct("order_id").alias("order_count"),
        round_half_up(F.sum(exact_line_sales()), 2, "decimal(38,2)").alias("total_revenue"))


COUNTRY_REVENUE_SQL = """
SELECT a.country, COUNT(DISTINCT d.order_id) AS order_count,
       CAST(ROUND(SUM(CASE WHEN d.unit_price IS NOT NULL
                 THEN d.unit_price * d.quantity * (1 - CAST(d.discount AS DECIMAL(18,6))) END), 2)
            AS DECIMAL(38,2)) AS total_revenue
FROM accounts a
JOIN purchase_orders o ON o.customer_code = a.customer_code
JOIN order_details d ON d.order_id = o.order_id
GROUP BY a.country
"""

ORDER_LINE_DOCUMENTS_SQL = """
SELECT CAST(d.order_id AS VARCHAR) || ':' || CAST(d.product_id AS VARCHAR) AS id,
       CAST(d.order_id AS VARCHAR) AS "orderId", o.order_date AS "orderDate",
       {'customerId': a.customer_code, 'companyName': a.company_name, 'contactName': a.contact_name,
        'country': a.country} AS customer,
       {'employeeId': s.employee_id, 'firstName': s.first_name, 'lastName': s.last_name,
        'title': s.title} AS employee,
       {'productId': d.product_id, 'productName': p.product_name, 'categoryName': c.category_name} AS product,
       CAST(d.unit_price AS DOUBLE) AS "unitPrice", d.quantity, d.discount,
       CAST(d.unit_price * d.quantity * (1 - CAST(d.discount AS DECIMAL(18,6))) AS DOUBLE) AS "lineSales"
FROM order_details d
JOIN purchase_orders o ON o.order_id = d.order_id
JOIN accounts a ON a.customer_code = o.customer_code
JOIN products p ON p.product_id = d.product_id
LEFT JOIN staff s ON s.employee_id = o.employee_id
LEFT JOIN categories c ON c.category_id = p.category_id
"""

FLATTEN_ORDER_DOCUMENTS_SQL = """
WITH docs AS (
  SELECT file_name, line_no, CAST(line AS JSON) AS j FROM export_lines
  WHERE json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT'
    AND NOT list_contains(json_keys(CAST(line AS JSON)), 'index')
    AND json_type(CAST(line AS JSON), '$.lines') = 'ARRAY'),
el AS (SELECT file_name, line_no, j, i, json_extract(j, '$.lines[' || i || ']') AS e
       FROM docs, range(CAST(json_array_length(j, '$.lines') AS BIGINT)) r(i))
SELECT file_name, line_no, CAST(i AS INT) AS line_index,
       COALESCE(TRY_CAST(j->>'$.id' AS BIGINT), 0) AS order_id, TRY_CAST(j->>'$.orderDate' AS TIMESTAMP),
       j->>'$.customer.customerId', j->>'$.customer.country',
       TRY_CAST(e->>'$.product.productId' AS BIGINT), e->>'$.product.productName', e->>'$.product.categoryName',
       TRY_CAST(e->>'$.unitPrice' AS DOUBLE), TRY_CAST(e->>'$.quantity' AS BIGINT), TRY_CAST(e->>'$.discount' AS DOUBLE),
       TRY_CAST(e->>'$.unitPrice' AS DOUBLE) * TRY_CAST(e->>'$.quantity' AS BIGINT) * (1 - TRY_CAST(e->>'$.discount' AS DOUBLE))
FROM el
"""
