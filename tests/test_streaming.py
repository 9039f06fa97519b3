"""Streaming feeds: fed file by file, stopped midway and resumed from the checkpoint, with copies arriving
far apart and late rows; the final sink must equal the batch result over the whole table."""

import os
import shutil

from pyspark.sql import functions as F

from revlens.operators import marketing, quality
from revlens.session import session_conf
from revlens.sources.tables import RAW_SCHEMAS, read_table
from revlens.streaming import feeds
from tests.conftest import data_dir


def _land_files(spark, table, name: str, folder: str, parts: int, with_copies: bool = False):
    """Split a table into `parts` files in row order; with `with_copies`, the first rows land again in the
    last file, so copies arrive several micro-batches apart."""
    rows = table.withColumn("_pos", F.monotonically_increasing_id())
    ordered = rows.orderBy("_pos").drop("_pos").collect()
    chunk = max(1, len(ordered) // parts + 1)
    staged = []
    for i in range(parts):
        piece = ordered[i * chunk:(i + 1) * chunk]
        if with_copies and i == parts - 1:
            piece = piece + ordered[:chunk // 2]
        path = os.path.join(folder, "_staged", f"{i:03d}")
        spark.createDataFrame(piece, table.schema).coalesce(1).write.mode("overwrite").parquet(path)
        staged.append(path)
    return staged


def _publish(staged: list[str], folder: str, name: str, upto: int, start: int = 0):
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for i in range(start, upto):
        for f in os.listdir(staged[i]):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(staged[i], f), os.path.join(target, f"part-{i:03d}.parquet"))


def _as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def _run_in_two_legs(spark, scratch, name, start, parts=4, with_copies=False):
    source = os.path.join(scratch, "source")
    staged = _land_files(spark, read_table(spark, data_dir("odd"), name), name, source, parts, with_copies)
    dest = os.path.join(scratch, "sink")
    _publish(staged, source, name, parts // 2)
    start(spark, source, dest, max_files_per_trigger=1)
    _publish(staged, source, name, parts, start=parts // 2)
    start(spark, source, dest, max_files_per_trigger=1)
    return dest


def test_activity_dedupe_stream_equals_batch(spark, scratch):
    dest = _run_in_two_legs(spark, scratch, "sales_activities", feeds.start_activity_dedupe, with_copies=True)
    expected = quality.dedupe_activities(read_table(spark, data_dir("odd"), "sales_activities"))
    got = feeds.activity_table(spark, dest)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_weekly_tickets_stream_equals_batch(spark, scratch):
    dest = _run_in_two_legs(spark, scratch, "support_tickets", feeds.start_weekly_tickets)
    expected = feeds.weekly_ticket_counts(read_table(spark, data_dir("odd"), "support_tickets"))
    assert _as_set(feeds.weekly_tickets_table(spark, dest)) == _as_set(expected)


def test_weekly_usage_stream_counts_each_row_once(spark, scratch):
    dest = _run_in_two_legs(spark, scratch, "product_usage", feeds.start_weekly_usage, with_copies=True)
    usage = read_table(spark, data_dir("odd"), "product_usage").dropDuplicates()
    expected = usage.groupBy("week").agg(
        F.count_distinct("customer_id").alias("customers"), F.sum("logins").cast("bigint").alias("logins"),
        F.sum("active_users").cast("bigint").alias("active_users"))
    assert _as_set(feeds.weekly_usage_table(spark, dest)) == _as_set(expected)


def test_monthly_funnel_stream_equals_batch(spark, scratch):
    odd = data_dir("odd")

    def start(spark, source, dest, max_files_per_trigger):
        return feeds.start_monthly_funnel(spark, source, dest, max_files_per_trigger, dims_folder=odd)

    dest = _run_in_two_legs(spark, scratch, "leads", start)
    funnel = marketing.marketing_funnel(read_table(spark, odd, "leads"), read_table(spark, odd, "accounts"),
                                        read_table(spark, odd, "opportunities"), read_table(spark, odd, "marketing_spend"))
    assert _as_set(feeds.monthly_funnel_table(spark, dest)) == _as_set(marketing.monthly_funnel(funnel))


def test_replayed_batch_does_not_duplicate(spark, scratch):
    """Running the feed again over the same files changes nothing."""
    source = os.path.join(scratch, "source")
    staged = _land_files(spark, read_table(spark, data_dir("sf0.001"), "support_tickets"), "support_tickets",
                         source, 2)
    _publish(staged, source, "support_tickets", 2)
    dest = os.path.join(scratch, "sink")
    feeds.start_weekly_tickets(spark, source, dest)
    first = _as_set(feeds.weekly_tickets_table(spark, dest))
    feeds.start_weekly_tickets(spark, source, dest)
    assert _as_set(feeds.weekly_tickets_table(spark, dest)) == first


def test_state_has_as_many_parts_as_tasks_run_at_a_time(spark, scratch):
    # Made-up usage rows for the test, one of them twice.
    rows = [(1, 0, 0.5, 2, 3, 1, 0, 0), (2, 0, 0.5, 1, 4, 1, 0, 0), (1, 0, 0.5, 2, 3, 1, 0, 0)]
    spark.createDataFrame(rows, RAW_SCHEMAS["product_usage"]).write.parquet(f"{scratch}/source/product_usage.parquet")
    own = {"spark.sql.shuffle.partitions": "23", "spark.sql.streaming.stateStore.providerClass":
           "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"}
    with session_conf(spark, own):
        query = feeds.start_weekly_usage(spark, f"{scratch}/source", f"{scratch}/sink")
        assert {key: spark.conf.get(key) for key in own} == own
    state = query.lastProgress["stateOperators"]
    assert [s["numShufflePartitions"] for s in state] == [spark.sparkContext.defaultParallelism] * 2
    assert all("rocksdbPutCount" in s["customMetrics"] for s in state)
    assert _as_set(feeds.weekly_usage_table(spark, f"{scratch}/sink")) == [(0, 2, 7, 3)]


def test_fingerprints_tell_null_positions_apart(spark):
    # Made-up rows for the test: equal values, NULL in different columns.
    rows = [(1, None, None, None, "email", None, "x", None, None, None),
            (1, None, None, None, "email", None, None, "x", None, None),
            (1, None, None, None, "email", None, None, "x", None, None)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["sales_activities"])
    assert feeds.dedupe_activity_stream(df).count() == 2


def test_upkeep_keeps_the_table_and_bounds_what_readers_open(spark, scratch):
    source, dest = os.path.join(scratch, "source"), os.path.join(scratch, "sink")
    table = read_table(spark, data_dir("odd"), "support_tickets")
    staged, sink = _land_files(spark, table, "support_tickets", source, 6), feeds.counter_sink("weekly_tickets", dest)
    for upto in (2, 4):
        _publish(staged, source, "support_tickets", upto, start=upto - 2)
        feeds.start_weekly_tickets(spark, source, dest, max_files_per_trigger=1)
        before = _as_set(feeds.weekly_tickets_table(spark, dest))
        if upto == 4:  # a stop while folding: the unfinished base has no mark of completion
            os.makedirs(f"{dest}/table/base/upto=3-unfinished")
            assert _as_set(feeds.weekly_tickets_table(spark, dest)) == before
        assert sink.fold(spark) and not sink.fold(spark)
        assert _as_set(feeds.weekly_tickets_table(spark, dest)) == before
        last, folders = sink.sources(spark)
        assert last == upto - 1 and len(folders) == 1
    _publish(staged, source, "support_tickets", 6, start=4)
    feeds.start_weekly_tickets(spark, source, dest, max_files_per_trigger=1)
    assert len(sink.sources(spark)[1]) == 3  # the base and two batches
    assert _as_set(feeds.weekly_tickets_table(spark, dest)) == _as_set(feeds.weekly_ticket_counts(table))
