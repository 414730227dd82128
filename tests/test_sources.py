import pytest
from pyspark.sql import types as T

from docweave.operators.profile import profile_tables
from docweave.operators.references import discover_references
from docweave.plans.sources import PROFILED_TABLES, reference_discovery, source_profile
from docweave.session import run_folder
from docweave.sources import delimited
from docweave.sources.tables import SCHEMAS

from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


def test_delimited_ingest_keeps_spaces_maps_empty_to_null_and_counts_rejects(spark):
    lines = [
        "1|ABC-1|7|2024-01-02 03:04:05.000006|2024-01-03 00:00:00.000000|2|12.50|USA|2024-01-04 00:00:00.000000",
        "2| ABC-2\t||2024-01-02 00:00:00.000000||1|-1.00||2024-01-04 00:00:00.000000",
        "x3|ABC-3|7|2024-01-02 00:00:00.000000||1|1.00|UK|2024-01-04 00:00:00.000000",
        "4|ABC-4|seven|2024-01-02 00:00:00.000000||1|1.00|UK|2024-01-04 00:00:00.000000",
    ]
    out = run_folder(spark, "delimited-test")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{out}/in")
    loaded, rejected = delimited.ingest_delimited(spark, f"{out}/in", SCHEMAS["purchase_orders"], f"{out}/loaded")
    counts = spark.read.json(f"{out}/loaded-counts").first()
    assert (counts["loaded"], counts["rejected"]) == (loaded.count(), rejected)
    rows = {r[0]: r for r in spark_rows(loaded)}
    assert rejected == 2 and set(rows) == {1, 2}
    assert rows[1][1] == "ABC-1" and rows[1][6] == 12.5 and str(rows[1][3]) == "2024-01-02 03:04:05.000006"
    assert rows[2][1] == " ABC-2\t" and rows[2][2] is None and rows[2][4] is None and rows[2][7] is None


def profile_sql(table, column, number, time):
    value = f"strftime({column}, '%Y-%m-%d %H:%M:%S.%f')" if time else f"{column}" if number else f"{column} COLLATE C"
    bounds = f"CAST(MIN({value}) AS DOUBLE), CAST(MAX({value}) AS DOUBLE), NULL, NULL" if number else \
        f"NULL, NULL, MIN({value}), MAX({value})"
    return (f"SELECT '{table}', '{column}', COUNT(*), COUNT(*) - COUNT({column}), (COUNT(*) - COUNT({column})) / COUNT(*), "
            f"COUNT(DISTINCT {column}), {bounds} FROM {table}")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_equals_one_query_per_column(spark, request, folder):
    path = request.getfixturevalue(folder)
    queries = [profile_sql(table, f.name, isinstance(f.dataType, T.NumericType), isinstance(f.dataType, T.TimestampNTZType))
               for table in PROFILED_TABLES for f in SCHEMAS[table].fields]
    con = duck(path)
    expected = [row for query in queries for row in duck_rows(con, query)]
    assert_same_rows(spark_rows(source_profile(spark, path)), expected)


def test_profile_of_odd_numbers_and_of_an_empty_table(spark):
    numbers = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (None,), (-2.5,)], "x double")
    found = {r.table_name: r for r in profile_tables(spark, {"numbers": numbers, "none": numbers.limit(0)}).collect()}
    row = found["numbers"]
    assert (row.row_count, row.null_count, row.distinct_count, row.min_number) == (6, 1, 3, -2.5) and row.max_number != row.max_number
    assert tuple(found["none"])[2:] == (0, 0, None, 0, None, None, None, None)


def _references(spark, path):
    """References found by comparing every pair of columns."""
    columns = {}
    for table in PROFILED_TABLES:
        rows = spark.read.parquet(f"{path}/{table}.parquet").toPandas()
        for f in SCHEMAS[table].fields:
            if f.dataType in (T.LongType(), T.StringType()):
                values = rows[f.name].dropna().tolist()
                columns[f"{table}.{f.name}"] = (f.dataType, [v for v in values if v != ""])
    for parent, (kind, keys) in columns.items():
        known = set(keys)
        for child, (other, values) in columns.items():
            shared = known & set(values)
            if child != parent and kind == other and shared and len(known) == len(keys):
                yield (child, parent, len(set(values)), len(known), len(shared), len(shared) / len(set(values)),
                       sum(v not in known for v in values))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_references_equal_those_of_all_column_pairs(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(reference_discovery(spark, path)), list(_references(spark, path)))


def test_numbers_and_texts_are_not_compared_and_empty_tables_have_no_references(spark):
    a = spark.createDataFrame([(1, "1"), (2, ""), (None, "")], "n long, t string")
    assert discover_references({"a": a, "b": a.limit(0)}).count() == 0
