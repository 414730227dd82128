"""The order-line change feed applied as a checkpointed stream.

A file stream of change events (declared schema, a bounded number of files per
micro-batch) runs ``foreachBatch``: each batch is validated, its rejected
events go to a quarantine folder, and the batch's own reduction (one winning
event per id) is appended as a delta under ``state/epoch=N``.  The state of an
id is the maximum of its deltas, so reading the state folds all deltas with the
same order-free, idempotent maximum the batch job uses; a replayed micro-batch
(after a restart from the checkpoint) only appends a duplicate delta, which the
maximum ignores, and nothing written earlier is ever deleted.  No watermark is used: late events
must still be compared by version, never dropped by event time.

Each micro-batch writes only its own delta, so its cost grows with the batch,
not with the state; ``compact_state`` folds the new deltas into a snapshot, from which reading goes on.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docweave.operators import cdc
from docweave.sources.tables import SCHEMAS


def _batch_writer(state_path: str, quarantine_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        valid, rejected = cdc.split_events(batch)
        rejected.write.mode("append").parquet(f"{quarantine_path}/epoch={epoch_id}")
        cdc.latest_state(valid).write.mode("append").parquet(f"{state_path}/epoch={epoch_id}")
    return write


def start_change_stream(spark: SparkSession, feed_path: str, state_path: str, checkpoint_path: str,
                        quarantine_path: str, files_per_batch: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream over the feed folder; with ``available_now`` it stops once the input is drained."""
    stream = (spark.readStream.schema(SCHEMAS["line_changes"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(feed_path))
    writer = (stream.writeStream.foreachBatch(_batch_writer(state_path, quarantine_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _snapshot(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest snapshot under ``path`` and the last epoch that it holds, or (None, -1)."""
    try:
        snapshots = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, -1
    last = snapshots.agg(F.max("last_epoch")).first()[0]
    return snapshots.where(F.col("last_epoch") == last).drop("last_epoch"), -1 if last is None else last


def read_state(spark: SparkSession, state_path: str, snapshots_path: str | None = None) -> DataFrame:
    """Current state per id: the winning event over all written deltas.

    With the folder of ``compact_state``, only deltas after the newest snapshot are read.
    """
    snapshot, last = _snapshot(spark, snapshots_path) if snapshots_path else (None, -1)
    stored = spark.read.parquet(state_path).where(F.col("epoch") > last).drop("epoch")
    if snapshot is not None:
        stored = stored.unionByName(snapshot)
    return cdc.latest_state(stored.select(
        "doc_id", "version", F.when(F.col("deleted"), cdc.DELETE).otherwise(cdc.UPSERT).alias("op"), "doc"))


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rejected events, each once, however often its micro-batch was replayed."""
    return spark.read.parquet(quarantine_path).drop("epoch").distinct()


def compact_state(spark: SparkSession, state_path: str, snapshots_path: str) -> DataFrame:
    """Fold the deltas since the last snapshot into a new one under ``snapshots_path`` and return it.

    Call it between runs of the stream, always with the same folder; older snapshots and deltas can then be archived.
    """
    _, before = _snapshot(spark, snapshots_path)
    last = spark.read.parquet(state_path).agg(F.max("epoch")).first()[0]
    if last is not None and last > before:
        read_state(spark, state_path, snapshots_path).write.parquet(f"{snapshots_path}/last_epoch={last}")
    snapshot, _ = _snapshot(spark, snapshots_path)
    return read_state(spark, state_path) if snapshot is None else snapshot
