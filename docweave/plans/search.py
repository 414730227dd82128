"""Search jobs over order documents, product names and order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import text
from docweave.functions.clock import wall_clock
from docweave.functions.edits import edit_distances
from docweave.functions.money import exact_line_sales
from docweave.operators import documents as docs
from docweave.operators import scoring
from docweave.operators import search as s
from docweave.sources.tables import Sources

# Synonym rules of the product-name analyzer: input phrase -> replacement.
SYNONYMS = {"soda": "beverages", "pop": "beverages", "sea food": "seafood", "veggies": "produce"}


def _documents(spark: SparkSession, source_dir: str, *leaves: str) -> DataFrame:
    """Order documents whose lines carry only the named leaves (all documents, all lines)."""
    return docs.order_documents(Sources(spark, source_dir), line_leaves=leaves)


def _counted_orders(src: Sources, counts: dict[str, Column], total: bool = False) -> DataFrame:
    """Orders of known customers with each count summed over their lines.

    Counts (or flags) are worked out once per product, so that lines carry numbers and no words.  ``total``
    adds ``lines`` and ``total_amount``; without it, lines of products that count nothing are left out early.
    """
    products = docs.product_dimension(src).select(
        "product_id", *[F.coalesce(count.cast("long"), F.lit(0)).alias(name) for name, count in counts.items()])
    sums = [F.sum(name).alias(name) for name in counts]
    if total:
        sums += [F.count(F.lit(1)).alias("lines"), F.sum(exact_line_sales()).alias("total_amount")]
    else:
        products = products.where(s.any_of([F.col(name) > 0 for name in counts]))
    per_order = src.order_details.join(products, "product_id").groupBy("order_id").agg(*sums)
    found = docs.customer_orders(src, account_cols=("company_name", "country")).join(per_order, "order_id", "left")
    found = found.fillna(0, subset=[*counts, *(["lines"] if total else [])])
    return found.withColumn("total_amount", docs.order_total("total_amount")) if total else found


def _name_words(words: list[str], tokens: Column | None = None) -> dict[str, Column]:
    """How often each word occurs in a product's name, as ``tf0``, ``tf1``..."""
    tokens = text.tokens("product_name") if tokens is None else tokens
    return {f"tf{i}": F.size(tokens) - F.size(F.array_remove(tokens, word)) for i, word in enumerate(words)}


def _some_line(pred) -> Column:
    return s.any_element(F.col("lines"), pred)


def order_search_fields() -> dict:
    """Client field names of the order documents under search semantics."""
    return {
        "Country": F.col("customer.country"),
        "CustomerId": F.col("customer.customerId"),
        "OrderId": F.col("id"),
        "EmployeeLastName": F.col("employee.lastName"),
        "ProductCategory": (F.col("lines"), lambda e: e["product"]["categoryName"]),
        "LineSales": (F.col("lines"), lambda e: e["lineSales"]),
    }


def order_line_sql_fields() -> dict:
    """Client field names of the flat order lines under SQL semantics."""
    return {
        "Country": F.col("country"),
        "CustomerId": F.col("customer_code"),
        "OrderId": F.col("order_id"),
        "ProductCategory": F.col("category_name"),
        "EmployeeLastName": F.col("last_name"),
        "LineSales": F.col("line_sales"),
    }


def sample_request(last_name: str | None):
    """The client request both search jobs answer."""
    return ("and", [
        ("terms", "Country", ["USA", "Germany", "France"]),
        ("range", "LineSales", 1000, 5000),
        ("not", ("term", "ProductCategory", "Cheese")),
        ("or", [("prefix", "CustomerId", "A"), ("match", "EmployeeLastName", last_name)]),
    ])


def _staff_last_name(src: Sources, employee_id: int) -> str | None:
    row = src.staff.filter(F.col("employee_id") == employee_id).select("last_name").first()
    return row[0] if row else None


HIT_LIMIT = 50


def search_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sample client request over order documents (search semantics): lines of the first 50 hits."""
    src = Sources(spark, source_dir)
    d = docs.order_documents(src, line_sales=True)
    where = s.compile_request(sample_request(_staff_last_name(src, 7)), order_search_fields(), "search")
    hits = d.filter(where).orderBy("order_id").limit(HIT_LIMIT).select(
        "order_id", "order_date", F.col("customer.customerId").alias("customer_id"),
        F.col("customer.country").alias("country"), F.col("employee.lastName").alias("employee_last_name"),
        F.transform("lines", lambda l: F.struct(l["product"]["categoryName"].alias("product_category"),
                                                l["lineSales"].alias("line_sales"))).alias("lines"))
    return hits.select("order_id", "order_date", "customer_id", "country", "employee_last_name",
                       F.posexplode("lines").alias("line_index", "l")).select(
        "order_id", F.col("line_index").cast("int"), "order_date", "customer_id", "country", "employee_last_name",
        F.col("l.product_category").alias("product_category"), F.col("l.line_sales").alias("line_sales"))


def search_request_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same request under SQL semantics over flat order lines: the first 50 passing rows."""
    src = Sources(spark, source_dir)
    rows = docs.order_lines(src, staff="left", categories="left").withColumn(
        "line_sales", exact_line_sales().cast("double"))
    where = s.compile_request(sample_request(_staff_last_name(src, 7)), order_line_sql_fields(), "sql")
    hits = rows.filter(where).orderBy("order_id", "product_id", "quantity", "unit_price").limit(HIT_LIMIT)
    return hits.select("order_id", "product_id", F.col("customer_code").alias("customer_id"), "country",
                       F.col("last_name").alias("employee_last_name"),
                       F.col("category_name").alias("product_category"), "line_sales")


def term_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact keyword tests: a country, a list of categories, and the keyword twin of the company name."""
    d = _documents(spark, source_dir, "product.categoryName")
    out = d.select(
        "order_id",
        s.leaf(F.col("customer.country") == "USA").alias("by_country"),
        _some_line(lambda l: l["product"]["categoryName"].isin("Soft Drinks", "Cheese")).alias("by_category"),
        s.leaf(s.keyword_twin(F.col("customer.companyName")) == "Grand Central Provisions Group")
        .alias("by_company"))
    return out.filter(F.col("by_country") | F.col("by_category") | F.col("by_company"))


RANGE_AS_OF = dt.datetime(2024, 12, 31, 12, 0, 0)


def range_date_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of the last 90 days (rounded to whole days from a fixed now) with amounts 1,000-5,000."""
    lo = s.date_math("now-90d/d", RANGE_AS_OF, upper=False)
    hi = s.date_math("now/d", RANGE_AS_OF, upper=True)
    d = _documents(spark, source_dir, "quantity")
    when = s.leaf((F.col("order_date") >= wall_clock(lo)) & (F.col("order_date") <= wall_clock(hi)))
    amount = s.leaf(F.col("total_amount").between(1000, 5000))
    return d.filter(when & amount).select("order_id", "order_date", "total_amount")


def prefix_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer codes starting with 'AB', or product names with a word starting with 'spar'."""
    d = _counted_orders(Sources(spark, source_dir), {"hits": s.token_prefix(text.tokens("product_name"), "spar")})
    out = d.select("order_id", s.leaf(F.col("customer_code").startswith("AB")).alias("by_customer"), (F.col("hits") > 0).alias("by_product"))
    return out.filter(F.col("by_customer") | F.col("by_product"))


def missing_field_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without an employee, without lines or without an order date."""
    d = _documents(spark, source_dir, "quantity")
    has_lines = s.leaf(F.size("lines") > 0)
    out = d.select("order_id", F.col("employee.employeeId").isNull().alias("no_employee"),
                   (~has_lines).alias("no_lines"), F.col("order_date").isNull().alias("no_date"))
    return out.filter(F.col("no_employee") | F.col("no_lines") | F.col("no_date"))


def boolean_clause_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """must / filter / should / must_not clauses under two-valued logic."""
    d = _counted_orders(Sources(spark, source_dir), {
        "cheese": F.col("category_name") == "Cheese", "soda": F.array_contains(text.tokens("product_name"), "soda")}, total=True)
    where = s.clauses(
        must=[s.leaf(F.col("country") == "Germany")],
        filter=[s.leaf(F.col("total_amount") >= 500)],
        should=[F.col("cheese") > 0, F.col("soda") > 0],
        must_not=[s.leaf(F.col("title") == "Sales Manager")])
    return d.filter(where).select("order_id", "country", "total_amount", F.col("title").alias("employee_title"))


def min_should_match_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents meeting at least two of four optional clauses; pct75 marks at least 75% of them."""
    d = _documents(spark, source_dir, "product.categoryName")
    optional = [s.leaf(F.col("customer.country") == "USA"), s.leaf(F.col("total_amount") > 2000),
                _some_line(lambda l: l["product"]["categoryName"] == "Soft Drinks"),
                s.leaf(F.col("employee.employeeId").isin(2, 3, 4, 5, 6))]
    out = d.select("order_id", s.matched_count(optional).alias("matched"))
    need = s.min_should_percent(len(optional), 75)
    return out.filter(F.col("matched") >= 2).select("order_id", F.col("matched").cast("int"),
                                                    (F.col("matched") >= need).alias("pct75"))


def nested_line_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line meeting all conditions (nested) compared with each condition on any line (flat)."""
    d = _documents(spark, source_dir, "product.productId", "quantity", "discount")
    conds = [lambda l: l["product"]["productId"] == 17, lambda l: l["quantity"] >= 20,
             lambda l: l["discount"] > 0]
    nested = _some_line(lambda l: s.all_of([s.leaf(c(l)) for c in conds]))
    flat = s.all_of([_some_line(c) for c in conds])
    return d.select("order_id", nested.alias("nested_match"), flat.alias("flat_match")).filter("flat_match")


def match_search(spark: SparkSession, source_dir: str, query: str = "Smoked Salmon") -> DataFrame:
    """Full-text match of product names against a query: matched query words and whether all matched."""
    q = list(dict.fromkeys(text.query_tokens(query)))
    counts = _name_words(q)
    d = _counted_orders(Sources(spark, source_dir), counts)
    matched = s.matched_count([F.col(name) > 0 for name in counts])
    return d.select("order_id", matched.cast("int").alias("matched")).filter(F.col("matched") >= 1).select(
        "order_id", "matched", (F.col("matched") == len(q)).alias("all_terms"))


def phrase_search(spark: SparkSession, source_dir: str, phrase: str = "sea food platter") -> DataFrame:
    """Orders with a product name containing the phrase; hits counts such lines."""
    d = _counted_orders(Sources(spark, source_dir), {"hits": text.contains_phrase(text.tokens("product_name"), phrase)})
    return d.select("order_id", F.col("hits").cast("int")).filter(F.col("hits") > 0)


FUZZY_QUERIES = ("chedar", "salmn", "brei", "ok")


def fuzzy_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names holding a word within the automatic edit distance of each misspelt query word."""
    products = Sources(spark, source_dir).products.select(
        "product_id", F.explode(F.array_distinct(text.tokens("product_name"))).alias("token"))
    expansions = text.fuzzy_expansions(products, "token", [(q, text.auto_edits(q)) for q in FUZZY_QUERIES])
    hits = products.join(expansions, products["token"] == expansions["word"], "inner")
    best = hits.groupBy("query", "product_id").agg(F.min(F.struct("distance", "token")).alias("b"))
    return best.select("query", "product_id", F.col("b.token").alias("token"),
                       F.col("b.distance").cast("int").alias("distance"))


MATCH_REQUESTS = (
    s.MatchRequest("auto", "smokd salmn", edits="auto", minimum="100%"),
    s.MatchRequest("edits", "chedar gouda brei", edits=1, minimum="75%"),
    s.MatchRequest("whitespace", "Salmon soda", analyzer="whitespace"),
    s.MatchRequest("empty_all", "...", zero_terms="all"),
    s.MatchRequest("empty_none", "..."),
)


def match_options_search(spark: SparkSession, source_dir: str,
                         requests: tuple[s.MatchRequest, ...] = MATCH_REQUESTS) -> DataFrame:
    """Order documents whose product names match requests with analyzer, fuzziness and minimum options.

    Returns how many distinct query words match.  Words are compared once per
    different word of the product names; lines then carry one flag for each query word.
    """
    src = Sources(spark, source_dir)
    targets = [(word, request.allowed_edits(word)) for request in requests for word in request.words()]
    names = src.products.select("product_id", F.explode(F.array_distinct(text.tokens("product_name"))).alias("word"))
    near = names.select("word").distinct().withColumn("near", edit_distances(F.col("word"), targets))
    flags = [f"hit{i}" for i in range(len(targets))]
    products = names.join(near, "word").groupBy("product_id").agg(
        F.lit(True).alias("known"), *[F.bool_or(F.get("near", F.lit(i)).isNotNull()).alias(f) for i, f in enumerate(flags)])
    hit = s.any_of([F.col(f) for f in flags]) if flags else F.lit(False)
    per_order = (src.order_details.select("order_id", "product_id").join(products.where(hit), "product_id")
                 .groupBy("order_id").agg(F.count("known").alias("lines"), *[F.bool_or(f).alias(f) for f in flags]))
    orders = docs.customer_orders(src, staff=None, account_cols=("country",)).select("order_id").join(per_order, "order_id", "left")
    answers, at = [], 0
    for request in requests:
        own, at = flags[at:at + len(request.words())], at + len(request.words())
        matched = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") for f in own), F.lit(0))
        answers.append(F.struct(F.lit(request.name).alias("request"), matched.alias("matched"),
                                (matched >= request.required()).alias("found")))
    return (orders.select("order_id", F.explode(F.array(*answers)).alias("a")).where("a.found")
            .select("a.request", "order_id", "a.matched"))


def synonym_search(spark: SparkSession, source_dir: str, query: str = "beverages seafood produce") -> DataFrame:
    """Match through the synonym analyzer; one flag per analyzed query word."""
    analyzer = text.SynonymAnalyzer(SYNONYMS)
    words = list(dict.fromkeys(analyzer.analyze_query(query)))
    counts = _name_words(words, analyzer.analyze(F.col("product_name")))
    d = _counted_orders(Sources(spark, source_dir), counts)
    out = d.select("order_id", *[(F.col(name) > 0).alias(w) for name, w in zip(counts, words)])
    return out.filter(s.any_of([F.col(w) for w in words]))


def keyword_normalized_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order documents per country under a lower-casing keyword normalizer."""
    src = Sources(spark, source_dir)
    d = src.purchase_orders.select("customer_code").join(src.accounts.select("customer_code", "country"),
                                                         "customer_code", "inner")
    return d.filter(F.col("country").isNotNull()).groupBy(F.lower("country").alias("key")).agg(
        F.count(F.lit(1)).alias("doc_count"))


AUTOCOMPLETE_INPUTS = ("spa", "sea fo", "CR", "käs")
EDGE_GRAM_MAX = 20


def autocomplete(products: DataFrame, inputs: DataFrame, max_gram: int = EDGE_GRAM_MAX) -> DataFrame:
    """(input, product_id, product_name) where every input word starts some word of the name.

    Product names are indexed by the leading fragments of their words; input
    words join that index, and a product matches an input when all of the
    input's words found it.
    """
    index = products.select("product_id", F.explode(text.edge_grams(text.tokens("product_name"), max_gram))
                            .alias("gram"))
    words = inputs.select("input", F.array_distinct(text.tokens("input")).alias("w")).select(
        "input", F.size("w").alias("n"), F.explode("w").alias("gram"))
    found = words.filter(F.length("gram") <= max_gram).join(index, "gram", "inner")
    complete = found.groupBy("input", "n", "product_id").agg(F.count_distinct("gram").alias("got")).filter(
        F.col("got") == F.col("n"))
    return complete.join(products.select("product_id", "product_name"), "product_id").select(
        "input", "product_id", "product_name")


def autocomplete_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product suggestions for four typed inputs."""
    products = Sources(spark, source_dir).products
    inputs = spark.createDataFrame([(i,) for i in AUTOCOMPLETE_INPUTS], "input string")
    return autocomplete(products, inputs)


def relevance_rank(spark: SparkSession, source_dir: str, query: str = "smoked salmon soda") -> DataFrame:
    """The 100 order documents with the highest BM25 score of their product names for the query."""
    src = Sources(spark, source_dir)
    words = list(dict.fromkeys(text.query_tokens(query)))
    tokens = F.coalesce(text.tokens("product_name"), F.array().cast("array<string>"))
    names = docs.product_dimension(src).select("product_id", tokens.alias("toks")).select(
        "product_id", F.size("toks").alias("dl"),
        *[F.size(F.array_remove("toks", w)).alias(f"other{i}") for i, w in enumerate(words)])
    per_order = src.order_details.select("order_id", "product_id").join(names, "product_id").groupBy("order_id").agg(
        F.sum("dl").alias("dl"), *[F.sum(F.col("dl") - F.col(f"other{i}")).alias(f"tf{i}") for i in range(len(words))])
    orders = docs.customer_orders(src, staff="left", account_cols=("country",)).select("order_id")
    scored = scoring.score_counts(orders.join(per_order, "order_id"), len(words))
    return scoring.top_hits(scored, 100, "order_id").select("order_id", "score", "rank")


def multi_field_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product and company names searched together: 'crab' required, 'spicy' excluded, 'provisons~1' optional."""
    src = Sources(spark, source_dir)
    required, excluded, fuzzy, edits = "crab", "spicy", "provisons", 1

    def words(table: DataFrame, key: str, name: str) -> DataFrame:
        return table.select(key, F.explode(F.array_distinct(text.tokens(name))).alias("word"))

    products, companies = words(src.products, "product_id", "product_name"), words(src.accounts, "customer_code", "company_name")
    near = text.fuzzy_expansions(products.select("word").unionAll(companies.select("word")), "word", [(fuzzy, edits)])

    def hits(named: DataFrame, key: str) -> DataFrame:
        """One row for each name that holds one of the words."""
        marked = named.join(near.select("word", F.lit(True).alias("near")), "word", "left").where(
            F.col("word").isin(required, excluded) | F.col("near"))
        return marked.groupBy(key).agg(F.bool_or(F.col("word") == required).alias("required"),
                                       F.bool_or(F.col("word") == excluded).alias("excluded"),
                                       F.bool_or(F.coalesce("near", F.lit(False))).alias("near"))

    flags = ["required", "excluded", "near"]
    per_order = src.order_details.select("order_id", "product_id").join(hits(products, "product_id"), "product_id").groupBy("order_id").agg(
        *[F.bool_or(f).alias(f"product_{f}") for f in flags])
    companies = hits(companies, "customer_code").select("customer_code", *[F.col(f).alias(f"company_{f}") for f in flags])
    orders = docs.customer_orders(src, staff=None, account_cols=()).select("order_id", "customer_code")
    found = orders.join(companies, "customer_code", "left").join(per_order, "order_id", "left").fillna(
        False, subset=[f"{side}_{f}" for side in ("product", "company") for f in flags])
    return found.where("(product_required or company_required) and not product_excluded and not company_excluded").select(
        "order_id", F.col("product_required").alias("product_hit"), F.col("company_required").alias("company_hit"),
        (F.col("product_near") | F.col("company_near")).alias("fuzzy_hit"))


SCORE_AS_OF = dt.datetime(2025, 1, 1)


def function_score_search(spark: SparkSession, source_dir: str, query: str = "smoked salmon soda",
                          min_score: float = 1.0) -> DataFrame:
    """BM25 hits re-scored by order value, recency decay and a country weight, cut at a minimum score.

    score = bm25 x log1p(total_amount / 1000) x exp-decay(order age, half-life 365 days) x weight
    (2 for the USA, else 1); documents scoring below ``min_score`` are dropped.
    """
    counts = _name_words(list(dict.fromkeys(text.query_tokens(query))))
    d = _counted_orders(Sources(spark, source_dir), counts | {"dl": F.size(text.tokens("product_name"))}, total=True)
    d = d.where("lines > 0").select("order_id", "order_date", "total_amount", "country", "dl", *counts)
    scored = scoring.score_counts(d, len(counts)).withColumnRenamed("score", "relevance")
    value = scoring.field_value_factor(F.col("total_amount"), 0.001, "log1p")
    decay = scoring.exp_decay(F.col("order_date"), wall_clock(SCORE_AS_OF), 365.0, 0.5)
    weight = scoring.filter_weight(F.col("country") == "USA", 2.0)
    out = scored.filter(F.col("relevance") > 0).select(
        "order_id", "relevance", value.alias("value_factor"), decay.alias("decay"), weight.alias("weight"))
    out = out.withColumn("score", F.col("relevance") * F.col("value_factor") * F.col("decay") * F.col("weight"))
    return out.filter(F.col("score") >= min_score)


# Reference SQL (DuckDB dialect) stating what each job returns, for tests.

_DOCS_SQL = r"""
WITH ord AS (
  SELECT o.order_id, o.order_date, a.customer_code, a.company_name, a.country, s.employee_id AS emp_id,
         s.last_name, s.title
  FROM purchase_orders o JOIN accounts a ON a.customer_code = o.customer_code
  LEFT JOIN staff s ON s.employee_id = o.employee_id),
ln AS (
  SELECT d.order_id, d.product_id, p.product_name, c.category_name, d.unit_price, d.quantity, d.discount,
         d.unit_price * d.quantity * (1 - CAST(d.discount AS DECIMAL(18,6))) AS sales,
         regexp_extract_all(lower(p.product_name), '[\p{L}\p{N}]+') AS toks
  FROM order_details d JOIN products p ON p.product_id = d.product_id
  LEFT JOIN categories c ON c.category_id = p.category_id),
tot AS (SELECT order_id, CAST(round_even(SUM(sales), 2) AS DECIMAL(38,2)) AS total FROM ln GROUP BY 1),
docs AS (SELECT ord.*, COALESCE(tot.total, CAST(0 AS DECIMAL(38,2))) AS total_amount
         FROM ord LEFT JOIN tot USING (order_id))
"""

ORDER_DOCUMENTS_BUILD_SQL = _DOCS_SQL + """
, arr AS (SELECT order_id, list({'product': {'productId': product_id, 'productName': product_name,
                                              'categoryName': category_name},
                                 'unitPrice': CAST(unit_price AS DOUBLE), 'quantity': quantity, 'discount': discount}
                                ORDER BY product_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
                                         discount NULLS FIRST) AS lines
          FROM ln GROUP BY 1)
SELECT CAST(o.order_id AS VARCHAR), o.order_id, o.order_date,
       {'customerId': a.customer_code, 'companyName': a.company_name, 'contactName': a.contact_name,
        'country': a.country},
       {'employeeId': s.employee_id, 'firstName': s.first_name, 'lastName': s.last_name, 'title': s.title},
       docs.total_amount, COALESCE(arr.lines, [])
FROM purchase_orders o JOIN accounts a ON a.customer_code = o.customer_code
LEFT JOIN staff s ON s.employee_id = o.employee_id
JOIN docs ON docs.order_id = o.order_id LEFT JOIN arr ON arr.order_id = o.order_id
"""

TERM_SEARCH_SQL = _DOCS_SQL + """
SELECT * FROM (
  SELECT order_id, COALESCE(country = 'USA', false) AS by_country,
         EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id AND category_name IN ('Soft Drinks', 'Cheese'))
           AS by_category,
         COALESCE(length(company_name) <= 256 AND company_name = 'Grand Central Provisions Group', false) AS by_company
  FROM docs) WHERE by_country OR by_category OR by_company
"""

RANGE_DATE_SEARCH_SQL = _DOCS_SQL + """
SELECT order_id, order_date, total_amount FROM docs
WHERE order_date >= TIMESTAMP '2024-10-02 00:00:00' AND order_date <= TIMESTAMP '2024-12-31 23:59:59.999999'
  AND total_amount BETWEEN 1000 AND 5000
"""

PREFIX_SEARCH_SQL = _DOCS_SQL + """
SELECT * FROM (
  SELECT order_id, COALESCE(starts_with(customer_code, 'AB'), false) AS by_customer,
         EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id
                 AND len(list_filter(toks, lambda t: starts_with(t, 'spar'))) > 0) AS by_product
  FROM docs) WHERE by_customer OR by_product
"""

MISSING_FIELD_SEARCH_SQL = _DOCS_SQL + """
SELECT * FROM (
  SELECT order_id, emp_id IS NULL AS no_employee,
         NOT EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id) AS no_lines, order_date IS NULL AS no_date
  FROM docs) WHERE no_employee OR no_lines OR no_date
"""

BOOLEAN_CLAUSE_SEARCH_SQL = _DOCS_SQL + """
SELECT order_id, country, total_amount, title FROM docs
WHERE country = 'Germany' AND total_amount >= 500
  AND (EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id AND category_name = 'Cheese')
       OR EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id AND list_contains(toks, 'soda')))
  AND NOT COALESCE(title = 'Sales Manager', false)
"""

MIN_SHOULD_MATCH_SEARCH_SQL = _DOCS_SQL + """
SELECT order_id, CAST(m AS INT), m >= 3 FROM (
  SELECT order_id,
         CAST(COALESCE(country = 'USA', false) AS INT) + CAST(COALESCE(total_amount > 2000, false) AS INT)
         + CAST(EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id AND category_name = 'Soft Drinks') AS INT)
         + CAST(COALESCE(emp_id IN (2, 3, 4, 5, 6), false) AS INT) AS m
  FROM docs) WHERE m >= 2
"""

NESTED_LINE_SEARCH_SQL = _DOCS_SQL + """
SELECT * FROM (
  SELECT order_id,
         EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id AND product_id = 17 AND quantity >= 20
                 AND discount > 0) AS nested_match,
         EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id AND product_id = 17)
         AND EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id AND quantity >= 20)
         AND EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id AND discount > 0) AS flat_match
  FROM docs) WHERE flat_match
"""

MATCH_SEARCH_SQL = _DOCS_SQL + """
, t AS (SELECT order_id, unnest(toks) AS tok FROM ln)
SELECT docs.order_id, CAST(COUNT(DISTINCT tok) AS INT) AS matched, COUNT(DISTINCT tok) = 2 AS all_terms
FROM docs JOIN t ON t.order_id = docs.order_id WHERE tok IN ('smoked', 'salmon') GROUP BY docs.order_id
"""

PHRASE_SEARCH_SQL = _DOCS_SQL + """
SELECT docs.order_id, CAST(COUNT(*) AS INT) AS hits
FROM docs JOIN ln ON ln.order_id = docs.order_id
WHERE contains(' ' || array_to_string(toks, ' ') || ' ', ' sea food platter ') GROUP BY docs.order_id
"""

SYNONYM_SEARCH_SQL = _DOCS_SQL + r"""
, a AS (SELECT order_id,
               string_split(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                   ' ' || array_to_string(toks, '  ') || ' ',
                   ' sea  food ', ' seafood ', 'g'), ' soda ', ' beverages ', 'g'), ' pop ', ' beverages ', 'g'),
                   ' veggies ', ' produce ', 'g'), ' ') AS atoks
        FROM ln)
SELECT * FROM (
  SELECT docs.order_id,
         bool_or(list_contains(atoks, 'beverages')) AS beverages, bool_or(list_contains(atoks, 'seafood')) AS seafood,
         bool_or(list_contains(atoks, 'produce')) AS produce
  FROM docs JOIN a ON a.order_id = docs.order_id GROUP BY docs.order_id) WHERE beverages OR seafood OR produce
"""

KEYWORD_NORMALIZED_TERMS_SQL = """
SELECT lower(a.country) AS key, COUNT(*) AS doc_count
FROM purchase_orders o JOIN accounts a ON a.customer_code = o.customer_code
WHERE a.country IS NOT NULL GROUP BY 1
"""

AUTOCOMPLETE_SEARCH_SQL = r"""
WITH inputs(input) AS (VALUES ('spa'), ('sea fo'), ('CR'), ('käs')),
itok AS (SELECT input, list_distinct(regexp_extract_all(lower(input), '[\p{L}\p{N}]+')) AS it FROM inputs),
ptok AS (SELECT product_id, product_name, regexp_extract_all(lower(product_name), '[\p{L}\p{N}]+') AS pt
         FROM products)
SELECT input, product_id, product_name FROM itok, ptok
WHERE len(it) > 0 AND len(list_filter(it, lambda w: length(w) <= 20
                          AND len(list_filter(pt, lambda p: starts_with(p, w))) > 0)) = len(it)
"""

RELEVANCE_RANK_SQL = _DOCS_SQL + """
, dt AS (SELECT order_id, flatten(list(toks)) AS toks FROM ln GROUP BY 1),
d AS (SELECT dt.order_id, toks, len(toks) AS dl FROM dt JOIN docs ON docs.order_id = dt.order_id),
q(t) AS (VALUES ('smoked'), ('salmon'), ('soda')),
stats AS (SELECT COUNT(*) AS n_docs, AVG(dl) AS avgdl FROM d),
df AS (SELECT t, COUNT(*) FILTER (WHERE list_contains(toks, t)) AS n FROM d, q GROUP BY t),
tf AS (SELECT order_id, dl, t, len(list_filter(toks, lambda x: x = t)) AS f FROM d, q),
sc AS (SELECT order_id, SUM(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * f * 2.2
                        / (f + 1.2 * (1 - 0.75 + 0.75 * dl / avgdl))) AS score
       FROM tf JOIN df USING (t), stats GROUP BY order_id)
SELECT order_id, score, CAST(ROW_NUMBER() OVER (ORDER BY score DESC, order_id) AS INT) AS rank
FROM sc WHERE score > 0 QUALIFY rank <= 100
"""

FUZZY_SEARCH_SQL = r"""
WITH q(query, k) AS (VALUES ('chedar', 2), ('salmn', 1), ('brei', 1), ('ok', 0)),
t AS (SELECT DISTINCT product_id, unnest(regexp_extract_all(lower(product_name), '[\p{L}\p{N}]+')) AS token
      FROM products),
m AS (SELECT query, product_id, token, damerau_levenshtein(query, token) AS distance FROM q, t
      WHERE damerau_levenshtein(query, token) <= k)
SELECT query, product_id, token, CAST(distance AS INT) FROM m
QUALIFY ROW_NUMBER() OVER (PARTITION BY query, product_id ORDER BY distance, token COLLATE C) = 1
"""

MATCH_OPTIONS_SEARCH_SQL = _DOCS_SQL + r"""
, q(request, word, edits, need) AS (VALUES
  ('auto', 'smokd', 1, 2), ('auto', 'salmn', 1, 2), ('edits', 'chedar', 1, 2), ('edits', 'gouda', 1, 2), ('edits', 'brei', 1, 2),
  ('whitespace', 'Salmon', 0, 1), ('whitespace', 'soda', 0, 1)),
near AS (SELECT DISTINCT request, word, need, t FROM q, (SELECT DISTINCT unnest(toks) AS t FROM ln)
         WHERE damerau_levenshtein(word, t) <= edits),
held AS (SELECT DISTINCT order_id, unnest(toks) AS t FROM ln),
hits AS (SELECT request, need, order_id, COUNT(DISTINCT word) AS matched FROM held JOIN near USING (t) GROUP BY ALL)
SELECT request, docs.order_id, CAST(matched AS INT) FROM docs JOIN hits ON hits.order_id = docs.order_id WHERE matched >= need
UNION ALL SELECT 'empty_all', order_id, 0 FROM docs
"""

MULTI_FIELD_SEARCH_SQL = _DOCS_SQL + r"""
, dt AS (SELECT order_id, flatten(list(toks)) AS p FROM ln GROUP BY 1),
d AS (SELECT docs.order_id, COALESCE(dt.p, []) AS p,
             COALESCE(regexp_extract_all(lower(docs.company_name), '[\p{L}\p{N}]+'), []) AS c
      FROM docs LEFT JOIN dt ON dt.order_id = docs.order_id)
SELECT order_id, list_contains(p, 'crab'), list_contains(c, 'crab'),
       len(list_filter(list_concat(p, c), lambda w: damerau_levenshtein(w, 'provisons') <= 1)) > 0
FROM d WHERE (list_contains(p, 'crab') OR list_contains(c, 'crab'))
  AND NOT list_contains(p, 'spicy') AND NOT list_contains(c, 'spicy')
"""

SEARCH_REQUEST_SQL_SQL = r"""
WITH l AS (
  SELECT d.order_id, d.product_id, d.quantity, d.unit_price, o.customer_code, a.country, s.last_name,
         c.category_name, CAST(d.unit_price * d.quantity * (1 - CAST(d.discount AS DECIMAL(18,6))) AS DOUBLE) AS ls
  FROM order_details d JOIN purchase_orders o ON o.order_id = d.order_id
  JOIN accounts a ON a.customer_code = o.customer_code JOIN products p ON p.product_id = d.product_id
  LEFT JOIN staff s ON s.employee_id = o.employee_id LEFT JOIN categories c ON c.category_id = p.category_id),
n AS (SELECT last_name AS v FROM staff WHERE employee_id = 7)
SELECT order_id, product_id, customer_code, country, last_name, category_name, ls FROM l
WHERE country IN ('USA', 'Germany', 'France') AND ls BETWEEN 1000 AND 5000 AND NOT (category_name = 'Cheese')
  AND (lower(customer_code) LIKE 'a%' OR contains(lower(last_name), lower((SELECT v FROM n))))
ORDER BY order_id, product_id, quantity, unit_price LIMIT 50
"""

SEARCH_REQUEST_SQL = _DOCS_SQL + r"""
, n AS (SELECT regexp_extract_all(lower(last_name), '[\p{L}\p{N}]+') AS q FROM staff WHERE employee_id = 7),
hits AS (
  SELECT order_id FROM docs
  WHERE country IN ('USA', 'Germany', 'France')
    AND EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id AND sales > 1000)
    AND EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id AND sales < 5000)
    AND NOT EXISTS (SELECT 1 FROM ln WHERE ln.order_id = docs.order_id AND category_name = 'Cheese')
    AND (COALESCE(starts_with(customer_code, 'A'), false)
         OR COALESCE(contains(' ' || array_to_string(regexp_extract_all(lower(last_name), '[\p{L}\p{N}]+'), ' ') || ' ',
                              ' ' || array_to_string((SELECT q FROM n), ' ') || ' '), false))
  ORDER BY order_id LIMIT 50),
ranked AS (SELECT ln.*, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY product_id NULLS FIRST,
                  quantity NULLS FIRST, unit_price NULLS FIRST, discount NULLS FIRST) - 1 AS line_index FROM ln)
SELECT docs.order_id, CAST(line_index AS INT), docs.order_date, docs.customer_code, docs.country, docs.last_name,
       ranked.category_name, CAST(ranked.sales AS DOUBLE)
FROM hits JOIN docs USING (order_id) JOIN ranked ON ranked.order_id = docs.order_id
"""
