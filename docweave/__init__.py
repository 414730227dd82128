"""docweave: relational tables to checked, searchable documents on Spark.

The library projects joined order tables into nested search documents, checks
and reconciles them against their sources, exports them as size-bounded bulk
files, keeps them current through keyed diffs and versioned change feeds, and
answers search and bucket-aggregation requests over them.  Every operation is a
function from DataFrames to DataFrames, so Catalyst plans and distributes it.

Layout:

* ``sources``   - declared table schemas, delimited files, JDBC extraction,
  glob-filtered snapshots, bulk NDJSON read-back.
* ``functions`` - column expressions: exact money arithmetic, tokenizing and
  analyzers, date math, wildcards, XML shredding.
* ``operators`` - document building, bulk export, search predicates, facets,
  quality checks, diffs and upserts, change-feed reduction, ranking, paging.
* ``streaming`` - the change feed applied as a checkpointed stream.
* ``plans``     - named jobs over a folder of source tables, each returning a
  DataFrame.
"""

__all__ = ["session"]
