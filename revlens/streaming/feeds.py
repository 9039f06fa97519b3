"""Streaming versions of the activity-log cleaner and the weekly and monthly counters.

Each feed reads its table as a file stream (new files landing in the table's folder are new rows), keeps
its progress in a checkpoint so a stopped run resumes without losing or repeating rows, and writes to a sink
under `dest`. None of them uses a watermark: copies and late rows may arrive at any distance and a late row
must never be dropped, so state keeps every key seen, in RocksDB on the executors' disks, not on their heaps.
The counters' state is small (one entry per customer-week, week or month); the activity cleaner keeps one
fixed-size fingerprint per distinct row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from revlens.functions.dates import week_index
from revlens.functions.keys import key_text, row_fingerprints, spread_key
from revlens.operators.marketing import account_milestones
from revlens.session import RECOMMENDED_CONF, session_conf
from revlens.sources.tables import RAW_SCHEMAS, read_table
from revlens.streaming.sinks import UpsertSink


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table `name` of `folder` as a stream of its files (a single file or a folder of part files)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def state_conf(spark: SparkSession) -> dict[str, str]:
    """Settings of a feed's state: one part per task that the cluster runs at a time, however many partitions batch jobs use.

    Every micro-batch opens and commits each part of the state, also where nothing changed, so parts beyond that only cost
    time. Spark keeps the number and the store in the checkpoint: a feed that began with others resumes with those. Where
    executors join only after the start, `spark.default.parallelism` should say how many tasks will run at a time.
    """
    provider = "spark.sql.streaming.stateStore.providerClass"
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism), provider: RECOMMENDED_CONF[provider],
            "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}  # counting looks each key up once more


def _run(spark: SparkSession, writer: DataStreamWriter, available_now: bool, wait: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with session_conf(spark, state_conf(spark)):
        query = writer.start()
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def dedupe_activity_stream(activities: DataFrame) -> DataFrame:
    """Distinct rows of the activity log, equal in every column (NULL equal to NULL), however late a copy.

    The deduplication state is keyed by activity_id and a 128-bit fingerprint of the row rather than the
    row itself, so each distinct row costs about 24 bytes of state however long its text columns are.
    """
    return (activities.select("*", *row_fingerprints(activities))
            .dropDuplicates(["activity_id", "_fp1", "_fp2"]).drop("_fp1", "_fp2"))


def start_activity_dedupe(spark: SparkSession, folder: str, dest: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Append each first-seen activity row to the parquet table `dest/table` (exactly once per row)."""
    stream = dedupe_activity_stream(read_stream(spark, folder, "sales_activities", max_files_per_trigger))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{dest}/_checkpoint").option("path", f"{dest}/table"))
    return _run(spark, writer, available_now, wait)


def weekly_ticket_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per (customer, week index); NULL customers or dates form their own groups."""
    return (tickets.groupBy("customer_id", week_index(F.col("created_at")).alias("week_idx"))
            .agg(F.count(F.lit(1)).alias("tickets")))


def weekly_usage_totals(usage: DataFrame) -> DataFrame:
    """Per week: customers with a row, logins and active users, each customer-week counted once.

    Rows equal in (customer_id, week) are copies of one row, so removing repeats of that key keeps exactly
    one row per distinct usage row and makes the row count per week the distinct customer count, which a
    streaming aggregate cannot count directly.
    """
    return (usage.dropDuplicates(["customer_id", "week"]).groupBy("week")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("logins").cast("bigint").alias("logins"),
                 F.sum("active_users").cast("bigint").alias("active_users")))


def monthly_funnel_counts(leads: DataFrame, milestones: DataFrame) -> DataFrame:
    """Leads, MQLs and SQLs per lead month with the funnel's flags, from the accounts' dates (account_id, sql_date)."""
    flagged = (leads.select("account_id", F.trunc("created_at", "month").alias("month"), spread_key("account_id", "lead_id").alias("_key"))
               .join(milestones.select(key_text("account_id").alias("_key"), "sql_date"), "_key", "left"))
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("account_id").isNotNull()).alias("mqls"),
        F.count_if(F.col("sql_date").isNotNull()).alias("sqls"))


#: The keys of each counter's stored table.
COUNTER_KEYS = {"weekly_tickets": ["customer_id", "week_idx"], "weekly_usage": ["week"], "monthly_funnel": ["month"]}


def counter_sink(counter: str, dest: str) -> UpsertSink:
    """The table that a counter keeps under `dest`. Its `fold` is the upkeep to run now and then, also while the stream runs."""
    return UpsertSink(f"{dest}/table", COUNTER_KEYS[counter])


def _start_upsert(spark: SparkSession, counts: DataFrame, sink: UpsertSink, checkpoint: str, available_now: bool,
                  wait: bool) -> StreamingQuery:
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink.write_batch))
    return _run(spark, writer, available_now, wait)


def start_weekly_tickets(spark: SparkSession, folder: str, dest: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, wait: bool = True) -> StreamingQuery:
    counts = weekly_ticket_counts(read_stream(spark, folder, "support_tickets", max_files_per_trigger))
    return _start_upsert(spark, counts, counter_sink("weekly_tickets", dest),
                         f"{dest}/_checkpoint", available_now, wait)


def start_weekly_usage(spark: SparkSession, folder: str, dest: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True, wait: bool = True) -> StreamingQuery:
    counts = weekly_usage_totals(read_stream(spark, folder, "product_usage", max_files_per_trigger))
    return _start_upsert(spark, counts, counter_sink("weekly_usage", dest), f"{dest}/_checkpoint", available_now, wait)


def start_monthly_funnel(spark: SparkSession, folder: str, dest: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, wait: bool = True, dims_folder: str | None = None
                         ) -> StreamingQuery:
    """The accounts' dates are worked out and stored once per start; every micro-batch reads the stored ones."""
    dims = dims_folder or folder
    stored = f"{dest}/_milestones/{uuid.uuid4().hex}"
    milestones = account_milestones(read_table(spark, dims, "accounts"), read_table(spark, dims, "opportunities"))
    milestones.select("account_id", "sql_date").write.parquet(stored)
    counts = monthly_funnel_counts(read_stream(spark, folder, "leads", max_files_per_trigger), spark.read.parquet(stored))
    return _start_upsert(spark, counts, counter_sink("monthly_funnel", dest), f"{dest}/_checkpoint", available_now, wait)


def activity_table(spark: SparkSession, dest: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS["sales_activities"]).parquet(f"{dest}/table")


def weekly_tickets_table(spark: SparkSession, dest: str) -> DataFrame:
    return (counter_sink("weekly_tickets", dest).read(spark)
            .select("customer_id", F.col("week_idx").cast("int"), F.col("tickets").cast("bigint")))


def weekly_usage_table(spark: SparkSession, dest: str) -> DataFrame:
    return counter_sink("weekly_usage", dest).read(spark).select(
        F.col("week").cast("int"), "customers", "logins", "active_users")


def monthly_funnel_table(spark: SparkSession, dest: str) -> DataFrame:
    return counter_sink("monthly_funnel", dest).read(spark).select("month", "leads", "mqls", "sqls")


# Reference SQL (DuckDB, tables registered as views under their names) for what each sink holds once the
# whole table has streamed through.

ACTIVITY_DEDUPE_SQL = "SELECT DISTINCT * FROM sales_activities"

WEEKLY_TICKETS_SQL = """
SELECT customer_id, CAST((created_at - DATE '2023-01-02') // 7 AS INTEGER) AS week_idx, COUNT(*) AS tickets
FROM support_tickets GROUP BY 1, 2
"""

WEEKLY_USAGE_SQL = """
SELECT CAST(week AS INTEGER) AS week, COUNT(DISTINCT customer_id) AS customers, CAST(SUM(logins) AS BIGINT) AS logins,
       CAST(SUM(active_users) AS BIGINT) AS active_users
FROM (SELECT DISTINCT * FROM product_usage) GROUP BY 1
"""


def _monthly_funnel_sql() -> str:
    from revlens.operators.marketing import MONTHLY_FUNNEL_SQL
    return MONTHLY_FUNNEL_SQL


MONTHLY_FUNNEL_SQL = _monthly_funnel_sql()
