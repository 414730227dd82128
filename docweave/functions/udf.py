"""User functions: database functions by name and per-row Python mapping.

``sql_function`` calls any built-in or registered function by name, JVM side.
``map_rows`` applies a Python function to every row of a result, batch by batch
through Arrow, for logic Spark's functions cannot express; it runs inside the
tasks, so its work is distributed with the rows.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sql_function(name: str, *args: Column | str) -> Column:
    """Call the function ``name`` on the arguments (a column name or a Column)."""
    return F.call_function(name, *[F.col(a) if isinstance(a, str) else a for a in args])


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema: str) -> DataFrame:
    """Rows of ``df`` mapped one to one by ``fn`` (a dict in, a dict out), with the given DDL schema."""
    def run(batches):
        for pdf in batches:
            yield pd.DataFrame([fn(r) for r in pdf.to_dict("records")])
    return df.mapInPandas(run, schema)
