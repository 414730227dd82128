"""Order-line documents from two live streams: orders and their lines.

A line becomes a document once both it and its order have arrived, whichever comes first and
however late.  Both sides of the join stay in the stream's state, which lives in the
checkpoint, so waiting lines outlast restarts.  It holds only the columns that documents need from
the two streams; names are joined afterwards.  Since any order may still come, nothing is ever dropped
from it, so it grows with all lines and orders.  The stream therefore keeps it on disk, in RocksDB,
whichever store the session names for others; a checkpoint goes on with the store it began with.

The file sink keeps a log of the files of each micro-batch, so a batch that is run again
after a failure adds nothing twice.  Read the documents with Spark, which follows that log.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docweave.operators.documents import order_line_spec, product_dimension, staff_dimension
from docweave.sources.tables import SCHEMAS, Sources

ORDER_COLUMNS = ["order_id", "customer_code", "employee_id", "order_date"]

_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",  # a batch stores its changes, not the whole state
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",  # one bound for all partitions of an executor
    f"{_STORE}.rocksdb.allowFAllocate": "false",  # no disk set aside for each of many small partitions
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",  # counting needs a lookup before every write
    "spark.sql.streaming.join.stateFormatVersion": "3",  # one store a partition instead of four
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for what is started inside; a stream keeps those that it started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def complete_documents(src: Sources, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Documents of the lines that find their order, customer and product."""
    known = src.accounts.select("customer_code", "company_name", "contact_name", "country")
    staff = staff_dimension(src)
    joined = (lines.join(orders.select(*ORDER_COLUMNS), "order_id").join(known, "customer_code")
              .join(product_dimension(src), "product_id"))
    return order_line_spec().project(joined.join(staff, joined["employee_id"] == staff["staff_employee_id"], "left"))


def start_order_line_stream(spark: SparkSession, source_dir: str, lines_path: str, orders_path: str, target: str,
                            checkpoint_path: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over two folders of Parquet files; with ``available_now`` it stops once both are drained.

    Customers, products, categories and staff are read from ``source_dir``.
    """
    def arriving(name: str, path: str) -> DataFrame:
        return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(path)

    documents = complete_documents(Sources(spark, source_dir), arriving("order_details", lines_path),
                                   arriving("purchase_orders", orders_path))
    writer = (documents.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _settings(spark, STATE_ON_DISK):
        return writer.start()


def waiting_lines(spark: SparkSession, lines_path: str, orders_path: str) -> DataFrame:
    """Lines that have arrived without an order so far."""
    lines = spark.read.schema(SCHEMAS["order_details"]).parquet(lines_path)
    orders = spark.read.schema(SCHEMAS["purchase_orders"]).parquet(orders_path).select("order_id")
    return lines.join(orders, "order_id", "left_anti")
