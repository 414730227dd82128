"""Order-line and order documents built from the six source tables.

Join strategy.  The order headers join the customer master first, at order
grain, so the hot customer key (one customer may hold a large share of all
orders) is joined on the header table, not on the eight-times-larger line
table; adaptive execution splits that skewed partition.  Products, categories
and staff are fixed-size dimensions and are broadcast after a row-count check.
The lines then join the headers on ``order_id``, which is not skewed.  Spark sizes
the tasks of that join by compressed bytes, and lines compress well, so large
inputs are cut by their number of lines instead; see ``LINES_PER_TASK``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions import jsonmap
from docweave.functions.money import exact_line_sales, line_sales_double, round_half_even
from docweave.operators.spec import DECLARED, DocumentSpec, FieldSpec
from docweave.sources.tables import Sources

# A task that joins lines sorts all of its rows in memory.
LINES_PER_TASK = 1_000_000

# Frame column for each declared source column of the joined order-line frame.
SOURCE_COLUMNS = {
    "order_details.order_id": "order_id",
    "order_details.product_id": "product_id",
    "order_details.unit_price": "unit_price",
    "order_details.quantity": "quantity",
    "order_details.discount": "discount",
    "purchase_orders.order_date": "order_date",
    "purchase_orders.customer_code": "customer_code",
    "purchase_orders.employee_id": "employee_id",
    "accounts.customer_code": "customer_code",
    "accounts.company_name": "company_name",
    "accounts.contact_name": "contact_name",
    "accounts.country": "country",
    "staff.employee_id": "staff_employee_id",
    "staff.first_name": "first_name",
    "staff.last_name": "last_name",
    "staff.title": "title",
    "products.product_name": "product_name",
    "products.category_id": "category_id",
    "categories.category_name": "category_name",
}


def staff_dimension(src: Sources) -> DataFrame:
    staff = src.staff.select(F.col("employee_id").alias("staff_employee_id"), "first_name", "last_name", "title")
    return src.dimension("staff", staff)


def product_dimension(src: Sources, categories: str = "left") -> DataFrame:
    """Products with their category name (``categories`` = 'left' or 'inner')."""
    cats = src.dimension("categories", src.categories.select("category_id", "category_name"))
    prods = src.products.select("product_id", "product_name", "category_id")
    joined = prods.join(cats, "category_id", categories)
    # Categories are unique by id, so the join holds at most one row per product.
    return src.dimension("products", joined)


def customer_orders(src: Sources, staff: str | None = "left", customers: str = "inner",
                    account_cols: tuple[str, ...] = ("company_name", "contact_name", "country")) -> DataFrame:
    """Order headers joined to their customer (equal as stored) and, optionally, staff."""
    acc = src.accounts.select("customer_code", *account_cols)
    orders = src.purchase_orders.join(acc, "customer_code", customers)
    if staff:
        st = staff_dimension(src)
        orders = orders.join(st, orders["employee_id"] == st["staff_employee_id"], staff)
    return orders


def order_lines(src: Sources, staff: str | None = "left", categories: str = "left",
                customers: str = "inner") -> DataFrame:
    """One flat row per order line that finds its order, customer and product."""
    lines = src.order_details.join(product_dimension(src, categories), "product_id", "inner")
    orders = customer_orders(src, staff, customers)
    stored = Sources(src.spark, src.source_dir)  # lines that replace the stored ones may be costly to count
    tasks = stored.row_count("order_details") // LINES_PER_TASK
    if tasks > src.spark.sparkContext.defaultParallelism:  # below that, Spark's own tasks are small enough
        lines, orders = lines.repartition(tasks, "order_id"), orders.repartition(tasks, "order_id")
    return lines.join(orders, "order_id", "inner")


def count_order_lines(src: Sources) -> int:
    """The number of rows of ``order_lines``: lines are counted by order before they are joined, so none is sorted."""
    lines = src.order_details.join(product_dimension(src), "product_id").groupBy("order_id").agg(F.count("*").alias("n"))
    return lines.join(customer_orders(src, account_cols=()), "order_id").agg(F.sum("n")).first()[0] or 0


def document_columns(lines: DataFrame, *extra: str) -> DataFrame:
    """Only those columns of ``order_lines`` that its documents are made of, and ``extra`` ones."""
    unused = {"category_id", "employee_id"}
    return lines.select(*[c for c in dict.fromkeys(SOURCE_COLUMNS.values()) if c not in unused], *extra)


def _doc_id(sep: str, hashed: bool = False) -> Column:
    # concat, not concat_ws: a null key part gives a null id instead of hiding it.
    key = F.concat(F.col("order_id").cast("string"), F.lit(sep), F.col("product_id").cast("string"))
    return F.sha2(key, 256) if hashed else key


def order_line_spec() -> DocumentSpec:
    """The 18-leaf order-line document: targets, index types, lineage and requirements."""
    return DocumentSpec("order_line", [
        FieldSpec("id", _doc_id(":"), "keyword", ("order_details.order_id", "order_details.product_id"),
                  DECLARED, required=True),
        FieldSpec("orderId", F.col("order_id").cast("string"), "keyword", ("order_details.order_id",), required=True),
        FieldSpec("orderDate", F.col("order_date"), "date", ("purchase_orders.order_date",)),
        FieldSpec("customer.customerId", F.col("customer_code"), "keyword", ("accounts.customer_code",),
                  required=True),
        FieldSpec("customer.companyName", F.col("company_name"), "text", ("accounts.company_name",)),
        FieldSpec("customer.contactName", F.col("contact_name"), "text", ("accounts.contact_name",)),
        FieldSpec("customer.country", F.col("country"), "keyword", ("accounts.country",)),
        FieldSpec("employee.employeeId", F.col("staff_employee_id"), "long", ("staff.employee_id",)),
        FieldSpec("employee.firstName", F.col("first_name"), "text", ("staff.first_name",)),
        FieldSpec("employee.lastName", F.col("last_name"), "text", ("staff.last_name",)),
        FieldSpec("employee.title", F.col("title"), "text", ("staff.title",)),
        FieldSpec("product.productId", F.col("product_id"), "long", ("order_details.product_id",), required=True),
        FieldSpec("product.productName", F.col("product_name"), "text", ("products.product_name",)),
        FieldSpec("product.categoryName", F.col("category_name"), "keyword", ("categories.category_name",)),
        FieldSpec("unitPrice", F.col("unit_price"), "double", ("order_details.unit_price",), required=True),
        FieldSpec("quantity", F.col("quantity"), "long", ("order_details.quantity",), required=True),
        FieldSpec("discount", F.col("discount"), "double", ("order_details.discount",), required=True),
        FieldSpec("lineSales", line_sales_double(), "double",
                  ("order_details.unit_price", "order_details.quantity", "order_details.discount"),
                  DECLARED, required=True),
    ])


def order_line_documents(src: Sources, *extra: Column) -> DataFrame:
    """Nested order-line documents: one per joined order line, repeats kept."""
    return order_line_spec().project(order_lines(src), *extra)


LINE_STRUCT = T.StructType([
    T.StructField("product", T.StructType([
        T.StructField("productId", T.LongType()), T.StructField("productName", T.StringType()),
        T.StructField("categoryName", T.StringType())])),
    T.StructField("unitPrice", T.DoubleType()), T.StructField("quantity", T.LongType()),
    T.StructField("discount", T.DoubleType())])


# Line leaves of an order document: dotted name -> (source column, type).
_LINE_LEAVES = {
    "product.productId": ("product_id", T.LongType()),
    "product.productName": ("product_name", T.StringType()),
    "product.categoryName": ("category_name", T.StringType()),
    "unitPrice": ("unit_price", T.DoubleType()),
    "quantity": ("quantity", T.LongType()),
    "discount": ("discount", T.DoubleType()),
    "lineSales": (None, T.DoubleType()),
}
ALL_LINE_LEAVES = tuple(k for k in _LINE_LEAVES if k != "lineSales")


def order_total(exact: str) -> Column:
    """The total to show for an exact sum of line sales: rounded to cents, 0 without any."""
    return F.coalesce(round_half_even(F.col(exact), 2, "decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))


def order_documents(src: Sources, line_sales: bool = False, line_leaves: tuple[str, ...] | None = None) -> DataFrame:
    """One document per order of a known customer, its lines nested and totalled.

    ``lines`` holds every line of the order whose product exists, sorted by
    product id, quantity, price and discount (nulls first).  ``line_sales`` adds a
    ``lineSales`` leaf to each line for search and scoring.  ``line_leaves``
    keeps only the named line leaves (dotted, e.g. ``product.categoryName``):
    jobs that test a few leaves shuffle only those, and, since their tests do
    not depend on line order, the lines are then left unsorted.
    """
    leaves = list(line_leaves) if line_leaves is not None else list(ALL_LINE_LEAVES)
    if line_sales and "lineSales" not in leaves:
        leaves.append("lineSales")
    lines = src.order_details.join(product_dimension(src), "product_id", "inner")

    def value(leaf):
        column, dtype = _LINE_LEAVES[leaf]
        return (line_sales_double() if column is None else F.col(column).cast(dtype)).alias(leaf.replace(".", "_"))
    if line_leaves is None:
        # Sort keys first, so sorting the collected structs orders the lines.
        keyed = ["product.productId", "quantity", "unitPrice", "discount"]
        ordered = keyed + [leaf for leaf in leaves if leaf not in keyed]
        collected = F.sort_array(F.collect_list(F.struct(*[value(leaf) for leaf in ordered])))
    else:
        collected = F.collect_list(F.struct(*[value(leaf) for leaf in leaves]))
    per_order = lines.groupBy("order_id").agg(collected.alias("_lines"), F.sum(exact_line_sales()).alias("_total"))

    def shape(e):
        product = [leaf for leaf in leaves if leaf.startswith("product.")]
        fields = {}
        if product:
            fields["product"] = F.struct(*[e[leaf.replace(".", "_")].alias(leaf.split(".", 1)[1]) for leaf in product])
        for leaf in leaves:
            if not leaf.startswith("product."):
                fields[leaf] = e[leaf]
        return F.struct(*[v.alias(k) for k, v in fields.items()])

    orders = customer_orders(src, staff="left", account_cols=("company_name", "contact_name", "country"))
    docs = orders.join(per_order, "order_id", "left")
    shaped = F.transform("_lines", shape)
    return docs.select(
        F.col("order_id").cast("string").alias("id"),
        F.col("order_id"),
        F.col("order_date"),
        F.struct(F.col("customer_code").alias("customerId"), F.col("company_name").alias("companyName"),
                 F.col("contact_name").alias("contactName"), F.col("country").alias("country")).alias("customer"),
        F.struct(F.col("staff_employee_id").alias("employeeId"), F.col("first_name").alias("firstName"),
                 F.col("last_name").alias("lastName"), F.col("title").alias("title")).alias("employee"),
        order_total("_total").alias("total_amount"),
        F.coalesce(shaped, F.array().cast(_line_array_type(leaves))).alias("lines"),
    )


def _line_array_type(leaves: list[str]) -> T.ArrayType:
    product = [T.StructField(leaf.split(".", 1)[1], _LINE_LEAVES[leaf][1]) for leaf in leaves
               if leaf.startswith("product.")]
    fields = ([T.StructField("product", T.StructType(product))] if product else []) + [
        T.StructField(leaf, _LINE_LEAVES[leaf][1]) for leaf in leaves if not leaf.startswith("product.")]
    return T.ArrayType(T.StructType(fields))


# The order document as exported in bulk files: the strict mapping's shape.
EXPORTED_ORDER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("orderDate", T.StringType()),
    T.StructField("customer", T.StructType([T.StructField("customerId", T.StringType()),
                                            T.StructField("country", T.StringType())])),
    T.StructField("employee", T.StructType([T.StructField("employeeId", T.LongType()),
                                            T.StructField("firstName", T.StringType()),
                                            T.StructField("lastName", T.StringType())])),
    T.StructField("totalAmount", T.DoubleType()),
    T.StructField("lines", T.ArrayType(LINE_STRUCT)),
])


def flatten_order_documents(export_lines: DataFrame) -> DataFrame:
    """Exported order documents expanded back into line rows with recomputed sales.

    A document is a line holding a JSON object with a ``lines`` array that is not
    a bulk action.  Unparsable and blank lines are dropped; unknown fields are
    ignored; a non-numeric id reads as order 0.
    """
    keys = F.json_object_keys("line")
    is_doc = (keys.isNotNull() & jsonmap.parse(F.col("line")).isNotNull() & ~F.array_contains(keys, "index")
              & F.json_array_length(F.get_json_object("line", "$.lines")).isNotNull())
    docs = export_lines.filter(is_doc).select(
        "file_name", "line_no", F.from_json("line", EXPORTED_ORDER_SCHEMA).alias("d"))
    exploded = docs.select("file_name", "line_no", "d.id", "d.orderDate", "d.customer",
                           F.posexplode("d.lines").alias("line_index", "l"))
    price, qty, disc = F.col("l.unitPrice"), F.col("l.quantity"), F.col("l.discount")
    return exploded.select(
        "file_name", "line_no", F.col("line_index").cast("int"),
        F.coalesce(F.col("id").try_cast("bigint"), F.lit(0).cast("bigint")).alias("order_id"),
        F.col("orderDate").try_cast("timestamp_ntz").alias("order_date"),
        F.col("customer.customerId").alias("customer_id"), F.col("customer.country").alias("country"),
        F.col("l.product.productId").alias("product_id"), F.col("l.product.productName").alias("product_name"),
        F.col("l.product.categoryName").alias("category_name"),
        price.alias("unit_price"), qty.alias("quantity"), disc.alias("discount"),
        (price * qty * (F.lit(1.0) - disc)).alias("line_sales"),
    )
