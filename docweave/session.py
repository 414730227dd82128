"""Spark session settings and shared scratch locations.

Jobs never create their own session; callers pass one in.  ``build_session`` is a
convenience for command-line runs and tests, with the settings this library
relies on: UTC session time, adaptive execution with skew-join splitting, and
Arrow transfer for the few pandas steps.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "docweave",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for the library's jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.variant.allowDuplicateKeys": "true",  # a JSON object with a repeated key is still valid
        # The state of streams stays on disk, not in memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Remove checkpoint files once the DataFrames that cut lineage with them are gone.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, the place for cut lineage and job output.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder; on a cluster a missing
    setting is an error, since a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docweave-ckpt-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return sc.getCheckpointDir()


def _output_root(spark: SparkSession) -> str:
    return (spark.conf.get("docweave.output.dir", None) or ensure_checkpoint_dir(spark)).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one job run, under the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return f"{_output_root(spark)}/docweave-runs/{name}-{uuid.uuid4().hex[:12]}"


def kept_folder(spark: SparkSession, name: str, source_dir: str) -> str:
    """The folder for what runs of a job leave to later runs over the same source."""
    return f"{_output_root(spark)}/docweave-kept/{name}-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:16]}"


def local_path(uri: str) -> str | None:
    """The local file-system path of a ``file:`` URI, or None for other schemes."""
    if uri.startswith("file:"):
        return uri[len("file:"):] if not uri.startswith("file://") else uri[len("file://"):]
    if "://" not in uri:
        return os.path.abspath(uri)
    return None
