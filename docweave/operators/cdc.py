"""Versioned change feeds: validation, latest state, tombstones, cutover and snapshot deltas.

The latest state of an id is an order-independent maximum of
``(version, is_delete, doc)``: a higher version wins, a delete wins a tie, and
between upserts the greater document text wins.  As a maximum it is
associative and idempotent, so Spark folds it map-side (a hot id costs one
partial row per task), duplicates and reordering change nothing, and replaying
a batch is harmless.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions import jsonmap
from docweave.operators.bulk import iso_wall_clock
from docweave.functions.clock import wall_clock
from docweave.operators.positions import with_next
from docweave.session import ensure_checkpoint_dir

UPSERT, DELETE = "upsert", "delete"


def valid_event(op: Column | None = None, doc: Column | None = None) -> Column:
    """Deletes are valid; an upsert needs a document that is a JSON object."""
    op = F.col("op") if op is None else op
    doc = F.col("doc") if doc is None else doc
    return F.coalesce((op == DELETE) | ((op == UPSERT) & jsonmap.is_object(jsonmap.parse(doc))), F.lit(False))


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid events, rejected events with a reason)."""
    ok = valid_event()
    rejected = events.filter(~ok).withColumn(
        "reason", F.when(F.col("op") == UPSERT, "invalid_document").otherwise("unknown_operation"))
    return events.filter(ok), rejected


def winner_key() -> Column:
    """Ordering of competing events of one id: version, then delete over upsert, then document text."""
    version, op, doc = F.col("version"), F.col("op"), F.col("doc")
    return F.struct(version.alias("version"), (op == DELETE).alias("deleted"),
                    F.when(op == UPSERT, doc).alias("doc"))


def latest_state(events: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per id: version, deleted and doc of the winning event (deletes kept as tombstones)."""
    best = events.groupBy(id_col).agg(F.max(winner_key()).alias("w"))
    return best.select(id_col, F.col("w.version").alias("version"), F.col("w.deleted").alias("deleted"),
                       F.col("w.doc").alias("doc"))


def version_history(events: DataFrame) -> DataFrame:
    """Every version of each id with its period of validity: ``valid_from`` to ``valid_to``, ``version`` to ``next_version``.

    Of events that share a version a delete wins, then the greater document text, then the
    earlier source time.  Each row ends where the id's next higher version begins.
    """
    ensure_checkpoint_dir(events.sparkSession)
    end = wall_clock("9999-12-31 00:00:00")  # the time left until then is greater for earlier events
    event = F.struct((F.col("op") == DELETE).alias("deleted"), F.when(F.col("op") == UPSERT, F.col("doc")).alias("doc"),
                     (end - F.col("source_ts")).alias("left"))
    versions = events.groupBy("doc_id", "version").agg(F.max(event).alias("e")).select(
        "doc_id", "version", "e.deleted", "e.doc", (end - F.col("e.left")).alias("valid_from")).checkpoint()
    periods = with_next(versions.select("doc_id", "version", "valid_from"), ["version"], ["doc_id"],
                        {"next_version": "version", "valid_to": "valid_from"}).drop("valid_from")
    return versions.join(periods, ["doc_id", "version"]).select(
        "doc_id", "version", "next_version", "deleted", "doc", "valid_from", "valid_to")


def as_of_version(history: DataFrame, version: int) -> DataFrame:
    """The documents as they were at ``version``, at most one per id; deleted ones are left out."""
    later = F.col("next_version").isNull() | (F.col("next_version") > version)
    return history.where((F.col("version") <= version) & later & ~F.col("deleted"))


def merge_state(state: DataFrame, events: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Fold new events into a state table with the same maximum; idempotent and order-free."""
    as_events = state.select(id_col, "version", F.when(F.col("deleted"), DELETE).otherwise(UPSERT).alias("op"),
                             "doc")
    return latest_state(as_events.unionByName(events.select(id_col, "version", "op", "doc")), id_col)


def cutover_state(snapshot_ids: DataFrame, events: DataFrame, cutover_version: int,
                  id_col: str = "doc_id") -> DataFrame:
    """Snapshot ids as upserts at the cutover version combined with the events.

    Highest version wins; at equal versions a delete beats an upsert and an event
    beats the snapshot.  Adds ``origin`` ('snapshot' or 'change').  Repeated snapshot
    ids change nothing.
    """
    version = F.col("version")
    snap = snapshot_ids.select(id_col, F.lit(cutover_version).cast("bigint").alias("version"),
                               *[F.lit(None).cast("bigint").alias(c) for c in ("event", "delete")])
    ev = events.select(id_col, "version", version.alias("event"), F.when(F.col("op") == DELETE, version).alias("delete"))
    # Highest versions of all, of events and of deletes: plain numbers, which Spark aggregates without sorting the ids.
    best = snap.unionByName(ev).groupBy(id_col).agg(*[F.max(c).alias(c) for c in ("version", "event", "delete")])
    wins = {c: F.coalesce(F.col(c) == version, F.lit(False)) for c in ("event", "delete")}
    return best.select(id_col, "version", wins["delete"].alias("deleted"),
                       F.when(wins["event"], "change").otherwise("snapshot").alias("origin"))


RETENTION_HOURS = 72

_RETENTION_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("version", T.LongType()),
    T.StructField("deleted", T.BooleanType()), T.StructField("resurrected", T.BooleanType()),
    T.StructField("tombstone_expires", T.TimestampNTZType())])


def _replay(batches, retention: pd.Timedelta):
    """Replay one partition's events, sorted by id and arrival, keeping one id's state at a time."""
    current, state, lost = None, None, None
    out: list[tuple] = []

    def emit():
        if current is not None and state is not None:
            out.append((current, state[0], state[1], state[3], state[2]))

    for pdf in batches:
        cols = [pdf[c].tolist() for c in ("doc_id", "version", "__del", "source_ts", "arrived_at")]
        for doc_id, version, is_del, source_ts, arrived in zip(*cols):
            if doc_id != current:
                emit()
                current, state, lost = doc_id, None, None
            if state is not None and state[1] and arrived > state[2]:
                lost, state = max(state[0], state[0] if lost is None else lost), None
            if state is None or version > state[0] or (version == state[0] and is_del):
                if lost is not None and version > lost:
                    lost = None
                resurrected = lost is not None and not is_del and version < lost
                expires = source_ts + retention if is_del else None
                state = (version, bool(is_del), expires, bool(resurrected or (state is not None and state[3])))
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=_RETENTION_SCHEMA.names)
            out = []
    emit()
    if out:
        yield pd.DataFrame(out, columns=_RETENTION_SCHEMA.names)


def retention_state(events: DataFrame, retention_hours: int = RETENTION_HOURS) -> DataFrame:
    """Apply events per id in arrival order with tombstones that expire ``retention_hours`` after the delete.

    An expired tombstone frees the id, so a late upsert with a version below the
    expired one applies again and is flagged ``resurrected`` (the flag stays while
    the state lives), also when a late delete came in between.  Expiry of the final state is measured at the last arrival of the
    whole feed.  Events are hash-partitioned by id and sorted by (id, arrival,
    version, delete first); each partition is then replayed as a stream, so only
    one id's state is held at a time, however many events an id has.
    """
    retention = pd.Timedelta(hours=retention_hours)
    ordered = (events.select("doc_id", "version", (F.col("op") == DELETE).alias("__del"), "source_ts",
                             "arrived_at")
               .repartition("doc_id")
               .sortWithinPartitions("doc_id", "arrived_at", "version", F.col("__del").desc()))
    per_id = ordered.mapInPandas(lambda it: _replay(it, retention), _RETENTION_SCHEMA)
    last_arrival = events.agg(F.max("arrived_at")).first()[0]
    alive = ~(F.col("deleted") & (F.col("tombstone_expires") < wall_clock(last_arrival)))
    return per_id.filter(F.coalesce(alive, F.lit(True))).select("doc_id", "version", "deleted", "resurrected")


def snapshot_delta(changes: DataFrame, key: str, version: int, value_cols: list[str]) -> DataFrame:
    """Upsert events for added and changed keys (new values), delete events for removed keys (null values)."""
    is_del = F.col("change") == "removed"
    return changes.select(
        F.col(key).alias("doc_id"), F.when(is_del, DELETE).otherwise(UPSERT).alias("op"),
        F.lit(version).cast("bigint").alias("version"),
        *[F.when(~is_del, F.col(c)).alias(c) for c in value_cols])


def event_bulk_lines(events: DataFrame, alias: str, value_cols: list[str]) -> DataFrame:
    """Bulk lines of change events: index action plus source for upserts, a delete action alone for deletes."""
    meta = F.struct(F.lit(alias).alias("_index"), F.col("doc_id").alias("_id"))
    index_action = F.to_json(F.struct(meta.alias("index")))
    delete_action = F.to_json(F.struct(meta.alias("delete")))
    types = {f.name: f.dataType.simpleString() for f in events.schema.fields}
    fields = [iso_wall_clock(F.col(c)).alias(c) if types.get(c) == "timestamp_ntz" else F.col(c) for c in value_cols]
    source = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return events.select("doc_id", F.when(F.col("op") == DELETE, delete_action)
                         .otherwise(F.concat_ws("\n", index_action, source)).alias("value"))
