"""Keyed diffs, upserts, inserts, replaces, updates and deletes as next-state DataFrames.

Plain Parquet has no row-level writes, so every write is a function from the
current table (and incoming rows) to the table's next state, written to a new
location.  Keyed operations are one full outer (or anti) join on the key;
comparison of the value columns is null-safe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.operators.positions import with_row_number


def _key_cond(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    parts = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, parts)


def _tagged(df: DataFrame, tag: str) -> DataFrame:
    return df.withColumn(tag, F.lit(True))


def diff(existing: DataFrame, incoming: DataFrame, keys: list[str], compare: list[str] | None = None) -> DataFrame:
    """Rows classified by key: 'added' (incoming values), 'changed' (incoming values), 'removed' (existing values).

    ``compare`` lists the value columns (default: all non-key columns); they
    compare null-safely.  Unchanged keys give no row.
    """
    cols = existing.columns
    compare = compare or [c for c in cols if c not in keys]
    old = _tagged(existing, "__old").alias("o")
    new = _tagged(incoming.select(*cols), "__new").alias("n")
    joined = old.join(new, _key_cond(old, new, keys, null_safe=False), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in compare]) \
        if compare else F.lit(True)
    change = (F.when(F.col("o.__old").isNull(), "added")
              .when(F.col("n.__new").isNull(), "removed")
              .when(~same, "changed"))
    picked = [F.when(F.col("n.__new").isNotNull(), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
              for c in cols]
    return joined.select(change.alias("change"), *picked).filter(F.col("change").isNotNull())


def apply_diff(existing: DataFrame, changes: DataFrame, keys: list[str],
               parts: tuple[str, ...] = ("removed", "changed", "added")) -> DataFrame:
    """Apply the chosen parts of a diff in the order delete, update, insert; adds ``origin``.

    Rows of ``existing`` untouched by the applied parts keep origin 'kept'.
    """
    cols = existing.columns
    applied = changes.filter(F.col("change").isin(*parts))
    touched = applied.filter(F.col("change").isin("removed", "changed")).select(*keys)
    remaining = existing.join(touched, keys, "left_anti").withColumn("origin", F.lit("kept"))
    updated = applied.filter(F.col("change") == "changed").select(*cols, F.lit("changed").alias("origin"))
    inserted = applied.filter(F.col("change") == "added").select(*cols, F.lit("added").alias("origin"))
    return remaining.unionByName(updated).unionByName(inserted)


def applied_counts(changes: DataFrame, parts: tuple[str, ...]) -> DataFrame:
    """Rows applied per part (a part with no rows counts 0)."""
    spark = changes.sparkSession
    wanted = spark.createDataFrame([(p,) for p in parts], "change string")
    counts = changes.groupBy("change").agg(F.count(F.lit(1)).alias("rows"))
    return wanted.join(counts, "change", "left").select("change", F.coalesce("rows", F.lit(0)).alias("rows"))


def insert(target: DataFrame, rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Append ``rows`` (only ``columns`` of them when given; the others stay null) to ``target``."""
    picked = rows.select(*(columns or rows.columns))
    return target.unionByName(picked, allowMissingColumns=True).select(*target.columns)


def output(next_state: DataFrame, actions: tuple[str, ...], columns: list[str], action_col: str = "action") -> DataFrame:
    """The chosen columns of rows a write inserted or updated, as returned to the caller."""
    return next_state.filter(F.col(action_col).isin(*actions)).select(*columns)


def upsert(target: DataFrame, incoming: DataFrame, keys: list[str], update: list[str],
           null_safe: bool = False) -> DataFrame:
    """Insert new keys; on a key conflict take only ``update`` columns from incoming (nulls overwrite).

    Adds ``action``: 'updated', 'inserted' or 'kept'.
    """
    cols = target.columns
    t = _tagged(target, "__t").alias("t")
    i = _tagged(incoming.select(*cols), "__i").alias("i")
    joined = t.join(i, _key_cond(t, i, keys, null_safe), "full_outer")
    in_t, in_i = F.col("t.__t").isNotNull(), F.col("i.__i").isNotNull()

    def pick(c):
        if c in update:
            return F.when(in_i, F.col(f"i.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        return F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"i.{c}")).alias(c)
    action = F.when(in_t & in_i, "updated").when(in_i, "inserted").otherwise("kept")
    return joined.select(*[pick(c) for c in cols], action.alias("action"))


def insert_ignore(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Keep every target row; add incoming rows whose key is new."""
    new = incoming.select(*target.columns).join(target.select(*keys), keys, "left_anti")
    return target.withColumn("action", F.lit("kept")).unionByName(new.withColumn("action", F.lit("inserted")))


def replace(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows replace whole target rows with the same key; other target rows stay."""
    present = target.select(*keys).withColumn("__was", F.lit(True))
    inc = incoming.select(*target.columns).join(present, keys, "left").withColumn(
        "action", F.when(F.col("__was"), "replaced").otherwise("inserted")).drop("__was")
    kept = target.join(incoming.select(*keys), keys, "left_anti").withColumn("action", F.lit("kept"))
    return inc.unionByName(kept)


def update(df: DataFrame, assignments: dict[str, Column], where: Column, flag: str | None = "updated") -> DataFrame:
    """Set columns on rows where ``where`` is true; a null predicate leaves the row unchanged."""
    hit = F.coalesce(where, F.lit(False))
    out = df.select(*[F.when(hit, assignments[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                      if c in assignments else F.col(c) for c in df.columns], hit.alias("__hit"))
    return out.withColumnRenamed("__hit", flag) if flag else out.drop("__hit")


def delete(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is true; rows where it is null stay."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def assign_keys(existing_codes: DataFrame, incoming_codes: DataFrame, code: str, key: str) -> DataFrame:
    """Surrogate keys: existing codes numbered 1..n in code order, new codes n+1... in code order.

    Numbering is a distributed row number over a range-partitioned sort; the
    only value on the driver is ``n``.
    """
    old = existing_codes.select(code).distinct()
    new = incoming_codes.select(code).distinct().join(old, code, "left_anti")
    n = old.count()
    old_keys = with_row_number(old, [F.col(code).asc()], name=key).withColumn("is_new", F.lit(False))
    new_keys = with_row_number(new, [F.col(code).asc()], name="__rn").select(
        code, (F.col("__rn") + F.lit(n)).alias(key), F.lit(True).alias("is_new"))
    return old_keys.unionByName(new_keys)
