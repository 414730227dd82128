"""Scalar-function and relational-filter jobs over the source tables.

These jobs apply the string, numeric, date, conversion and conditional
functions the document pipeline relies on, and SQL's three-valued filters, to
whole tables, so their semantics are pinned down by tests: nulls propagate
through ``concat`` but not ``concat_ws``, ``greatest`` skips nulls, an empty
``IN`` list matches nothing and an empty ``NOT IN`` everything, ``LIKE`` is
case-insensitive, and a null predicate drops the row with or without ``NOT``.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.clock import epoch_seconds
from docweave.sources.tables import Sources


def isin_or_false(c: Column, values: list) -> Column:
    """``c IN (values)``; an empty list is false (not null)."""
    return c.isin(*values) if values else F.lit(False)


def not_in_or_true(c: Column, values: list) -> Column:
    """``c NOT IN (values)``; an empty list is true, even for a null ``c``."""
    return ~c.isin(*values) if values else F.lit(True)


def optional(flag: bool, predicate: Column) -> Column:
    """A clause applied only when ``flag`` is set."""
    return predicate if flag else F.lit(True)


def order_line_filter_set() -> dict[str, Column]:
    """Named filters over order lines joined to their product name."""
    price = F.col("unit_price")
    return {
        "price_above_100": price > 100,
        "quantity_between_10_and_20": F.col("quantity").between(10, 20),
        "product_in_list": isin_or_false(F.col("product_id"), [17, 1, 2]),
        "product_in_empty_list": isin_or_false(F.col("product_id"), []),
        "product_not_in_empty_list": not_in_or_true(F.col("product_id"), []),
        "name_like_soda_any_case": F.col("product_name").ilike("%soda%"),
        "price_missing": price.isNull(),
        "price_present_and_discounted": price.isNotNull() & (F.col("discount") > 0),
        "not_price_above_100": ~(price > 100),
        "price_above_100_or_bulk": (price > 100) | (F.col("quantity") >= 100),
        "optional_clause_off": optional(False, price > 100),
        "optional_clause_on": optional(True, price > 100),
        "name_longer_than_20": F.length("product_name") > 20,
    }


def order_line_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of order lines passing each named SQL filter (null predicates drop the row)."""
    src = Sources(spark, source_dir)
    lines = src.order_details.join(src.dimension("products", src.products.select("product_id", "product_name")),
                                   "product_id", "left")
    filters = order_line_filter_set()
    counts = lines.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"f{i}") for i, p in enumerate(filters.values())])
    stack = ", ".join(f"'{name}', f{i}" for i, name in enumerate(filters))
    return counts.selectExpr(f"stack({len(filters)}, {stack}) as (filter_name, matched_rows)") \
        .select("filter_name", F.col("matched_rows").cast("long"))


def customer_text_functions(spark: SparkSession, source_dir: str) -> DataFrame:
    """String slicing, building, codes and conditionals applied to every customer row."""
    a = Sources(spark, source_dir).accounts
    name, city, country = F.col("company_name"), F.col("city"), F.col("country")
    return a.select(
        "customer_code",
        F.left(name, F.lit(5)).alias("name_left5"), F.right(name, F.lit(5)).alias("name_right5"),
        F.substring(name, 3, 4).alias("name_mid"), F.instr(name, "a").alias("first_a"),
        F.locate("a", name, 5).alias("first_a_from_5"),
        F.concat(city, F.lit(", "), country).alias("city_country"),
        F.concat_ws(", ", city, country).alias("city_country_ws"),
        F.replace(name, F.lit(" "), F.lit("_")).alias("name_underscored"),
        F.translate(F.col("customer_code"), "ABC", "xyz").alias("code_translated"),
        F.reverse(F.col("customer_code")).alias("code_reversed"),
        F.lpad(city, 12, ".").alias("city_lpad"), F.rpad(city, 12, ".").alias("city_rpad"),
        F.format_string("%s (%s)", name, F.coalesce(country, F.lit("?"))).alias("label"),
        F.ascii(name).alias("name_first_code"), F.hex(F.col("customer_code")).alias("code_hex"),
        # chr takes the code modulo 256; quoting doubles single quotes; a zero blob is hex '00' repeated.
        F.chr(F.ascii(name)).alias("name_first_char_byte"),
        F.concat(F.lit("'"), F.replace(name, F.lit("'"), F.lit("''")), F.lit("'")).alias("name_quoted"),
        F.hex(F.unhex(F.repeat(F.lit("00"), F.length(F.col("customer_code"))))).alias("code_zero_blob_hex"),
        F.coalesce(F.col("contact_name"), F.col("contact_title"), F.lit("n/a")).alias("contact_or_title"),
        F.nvl2(country, F.lit("known"), F.lit("unknown")).alias("country_known"),
        F.nullif(country, F.lit("USA")).alias("country_unless_usa"),
        F.when(country == "USA", "domestic").when(country.isNull(), "unknown").otherwise("export")
        .alias("market"))


def order_value_functions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arithmetic, date arithmetic and conversions applied to every order header."""
    po = Sources(spark, source_dir).purchase_orders
    freight, d, s = F.col("freight"), F.col("order_date"), F.col("shipped_date")
    day = d.cast("date")
    return po.select(
        "order_id",
        F.abs(freight).alias("freight_abs"), F.round(freight, 0).alias("freight_round"),
        F.ceil(freight).alias("freight_ceil"), F.floor(freight).alias("freight_floor"),
        F.signum(freight).alias("freight_sign"), F.pow(freight, 2).alias("freight_squared"),
        F.sqrt(F.abs(freight)).alias("freight_sqrt"), (freight % 7).alias("freight_mod_7"),
        F.greatest(freight, F.col("ship_via")).alias("freight_or_via_max"),
        F.least(freight, F.col("ship_via")).alias("freight_or_via_min"),
        F.date_add(day, 30).alias("due_date"), F.add_months(day, 1).alias("next_month"),
        F.last_day(day).alias("month_end"), F.next_day(day, "Mon").alias("next_monday"),
        F.datediff(s, d).alias("days_to_ship"),
        epoch_seconds(d).alias("epoch_seconds"),
        (epoch_seconds(d) / 86400.0 + 2440587.5).alias("julian_day"),
        F.date_format(d, "yyyy/MM/dd HH:mm").alias("order_stamp"),
        F.col("ship_country").try_cast("int").alias("ship_country_as_int"),
        F.typeof(freight).alias("freight_type"))


ORDER_LINE_FILTERS_SQL = """
WITH l AS (SELECT d.*, p.product_name FROM order_details d LEFT JOIN products p ON p.product_id = d.product_id)
SELECT 'price_above_100', COUNT(*) FILTER (WHERE unit_price > 100) FROM l
UNION ALL SELECT 'quantity_between_10_and_20', COUNT(*) FILTER (WHERE quantity BETWEEN 10 AND 20) FROM l
UNION ALL SELECT 'product_in_list', COUNT(*) FILTER (WHERE product_id IN (17, 1, 2)) FROM l
UNION ALL SELECT 'product_in_empty_list', 0
UNION ALL SELECT 'product_not_in_empty_list', COUNT(*) FROM l
UNION ALL SELECT 'name_like_soda_any_case', COUNT(*) FILTER (WHERE product_name ILIKE '%soda%') FROM l
UNION ALL SELECT 'price_missing', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM l
UNION ALL SELECT 'price_present_and_discounted', COUNT(*) FILTER (WHERE unit_price IS NOT NULL AND discount > 0) FROM l
UNION ALL SELECT 'not_price_above_100', COUNT(*) FILTER (WHERE NOT (unit_price > 100)) FROM l
UNION ALL SELECT 'price_above_100_or_bulk', COUNT(*) FILTER (WHERE unit_price > 100 OR quantity >= 100) FROM l
UNION ALL SELECT 'optional_clause_off', COUNT(*) FROM l
UNION ALL SELECT 'optional_clause_on', COUNT(*) FILTER (WHERE unit_price > 100) FROM l
UNION ALL SELECT 'name_longer_than_20', COUNT(*) FILTER (WHERE length(product_name) > 20) FROM l
"""

CUSTOMER_TEXT_FUNCTIONS_SQL = """
SELECT customer_code, left(company_name, 5), right(company_name, 5), substr(company_name, 3, 4),
       instr(company_name, 'a'),
       CASE WHEN company_name IS NULL THEN NULL WHEN instr(substr(company_name, 5), 'a') = 0 THEN 0
            ELSE instr(substr(company_name, 5), 'a') + 4 END,
       city || ', ' || country, concat_ws(', ', city, country), replace(company_name, ' ', '_'),
       translate(customer_code, 'ABC', 'xyz'), reverse(customer_code), lpad(city, 12, '.'), rpad(city, 12, '.'),
       printf('%s (%s)', company_name, coalesce(country, '?')), ascii(company_name), hex(customer_code),
       chr(CAST(ascii(company_name) % 256 AS INTEGER)), '''' || replace(company_name, '''', '''''') || '''',
       repeat('00', CAST(length(customer_code) AS INTEGER)),
       coalesce(contact_name, contact_title, 'n/a'), CASE WHEN country IS NOT NULL THEN 'known' ELSE 'unknown' END,
       nullif(country, 'USA'),
       CASE WHEN country = 'USA' THEN 'domestic' WHEN country IS NULL THEN 'unknown' ELSE 'export' END
FROM accounts
"""

ORDER_VALUE_FUNCTIONS_SQL = """
SELECT order_id, abs(freight), round(freight, 0), ceil(freight), floor(freight), CAST(sign(freight) AS DOUBLE),
       pow(CAST(freight AS DOUBLE), 2), sqrt(abs(CAST(freight AS DOUBLE))), freight % 7,
       greatest(CAST(freight AS DECIMAL(20,2)), CAST(ship_via AS DECIMAL(20,2))),
       least(CAST(freight AS DECIMAL(20,2)), CAST(ship_via AS DECIMAL(20,2))),
       CAST(order_date AS DATE) + 30, CAST(CAST(order_date AS DATE) + INTERVAL 1 MONTH AS DATE),
       last_day(CAST(order_date AS DATE)), CAST(order_date AS DATE) + CAST(8 - isodow(order_date) AS INTEGER),
       date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE)),
       CAST(epoch(order_date) AS BIGINT), epoch(order_date) / 86400.0 + 2440587.5,
       strftime(order_date, '%Y/%m/%d %H:%M'), TRY_CAST(ship_country AS INT), 'decimal(18,2)'
FROM purchase_orders
"""
