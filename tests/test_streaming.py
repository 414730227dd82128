import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docweave.operators import cdc
from docweave.session import run_folder
from docweave.plans.documents import ORDER_LINE_DOCUMENTS_SQL
from docweave.sources.tables import Sources
from docweave.streaming import changes as stream
from docweave.streaming import order_lines

from tests.conftest import assert_same_rows, check_against_sql, spark_rows


def test_stream_with_restart_and_replay_reaches_the_batch_state(spark, odd):
    events = spark.read.parquet(os.path.join(odd, "line_changes.parquet"))
    run = run_folder(spark, "stream-test")
    feed, state, ckpt, quarantine = (f"{run}/{p}" for p in ("feed", "state", "checkpoint", "quarantine"))
    cut = events.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    first = events.filter(F.col("arrived_at") <= F.lit(cut))
    second = events.filter(~(F.col("arrived_at") <= F.lit(cut)) | F.col("arrived_at").isNull())
    first.repartition(3).write.parquet(feed)
    stream.start_change_stream(spark, feed, state, ckpt, quarantine).awaitTermination()
    second.repartition(3).write.mode("append").parquet(feed)
    stream.start_change_stream(spark, feed, state, ckpt, quarantine).awaitTermination()
    valid, _ = cdc.split_events(events)
    expected = spark_rows(cdc.latest_state(valid))
    assert_same_rows(spark_rows(stream.read_state(spark, state)), expected)
    # Delivering an applied batch again, twice under one epoch as a replay after a failure would,
    # changes nothing.
    writer = stream._batch_writer(state, quarantine)
    writer(second, 999)
    writer(second, 999)
    assert_same_rows(spark_rows(stream.read_state(spark, state)), expected)
    compacted = stream.compact_state(spark, state, f"{run}/compacted")
    assert_same_rows(spark_rows(compacted), expected)
    # Later deltas are added to the snapshot, which stands for all earlier ones.
    newer = first.where("op = 'delete'").limit(20).withColumn("version", F.lit(10 ** 15))
    stream._batch_writer(state, quarantine)(newer, 1000)
    after = spark_rows(cdc.latest_state(valid.unionByName(newer)))
    assert_same_rows(spark_rows(stream.read_state(spark, state, f"{run}/compacted")), after)
    # A row planted in a folded delta shows that folded deltas are not read again.
    cdc.latest_state(newer.withColumn("doc_id", F.lit("planted"))).write.mode("append").parquet(f"{state}/epoch=999")
    assert_same_rows(spark_rows(stream.read_state(spark, state, f"{run}/compacted")), after)
    assert_same_rows(spark_rows(stream.compact_state(spark, state, f"{run}/compacted")), after)


@pytest.mark.parametrize("first", ["lines", "orders", "both"])
def test_order_lines_meet_their_orders_in_any_order_with_a_restart_and_a_replay(spark, odd, tmp_path, first):
    src, paths = Sources(spark, odd), {name: str(tmp_path / name) for name in ("lines", "orders", "documents", "checkpoint")}
    tables = {"lines": src.order_details, "orders": src.purchase_orders}

    def arrive(name, part):
        half = F.pmod(F.coalesce("order_id", F.lit(0)), F.lit(2)) == part
        tables[name].where(half).repartition(2).write.mode("append").parquet(paths[name])

    def drain():
        order_lines.start_order_line_stream(spark, odd, paths["lines"], paths["orders"], paths["documents"],
                                            paths["checkpoint"]).awaitTermination()

    waves = {"lines": [("lines", 0), ("lines", 1), ("orders", 0), ("orders", 1)],
             "orders": [("orders", 1), ("orders", 0), ("lines", 1), ("lines", 0)],
             "both": [("lines", 0), ("orders", 1), ("orders", 0), ("lines", 1)]}[first]
    for name in tables:
        tables[name].limit(0).write.parquet(paths[name])
    for name, part in waves[:2]:
        arrive(name, part)
    drain()
    for name, part in waves[2:]:
        arrive(name, part)
    drain()
    check_against_sql(spark.read.parquet(paths["documents"]), odd, ORDER_LINE_DOCUMENTS_SQL)

    # Without its commit the last batch runs again, as after a failure.
    commits = Path(paths["checkpoint"], "commits")
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    Path(commits, f".{last.name}.crc").unlink(missing_ok=True)
    drain()
    check_against_sql(spark.read.parquet(paths["documents"]), odd, ORDER_LINE_DOCUMENTS_SQL)

    waiting = order_lines.waiting_lines(spark, paths["lines"], paths["orders"])
    assert waiting.count() == src.order_details.join(src.purchase_orders, "order_id", "left_anti").count() > 0


def test_waiting_lines_are_kept_on_disk_whatever_store_the_session_names(spark, tiny, tmp_path):
    src, key = Sources(spark, tiny), "spark.sql.streaming.stateStore.providerClass"
    src.order_details.limit(50).write.parquet(str(tmp_path / "lines"))
    src.purchase_orders.limit(50).write.parquet(str(tmp_path / "orders"))
    before, in_memory = spark.conf.get(key), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(key, in_memory)
    try:
        query = order_lines.start_order_line_stream(spark, tiny, *[str(tmp_path / name) for name in (
            "lines", "orders", "documents", "checkpoint")])
        query.awaitTermination()
        assert spark.conf.get(key) == in_memory
    finally:
        spark.conf.set(key, before)
    assert any("rocksdb" in name for name in query.lastProgress["stateOperators"][0]["customMetrics"])
