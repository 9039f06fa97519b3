"""Incremental refresh of the typed warehouse from raw batches, by primary-key upsert.

Each batch is checked with the load rules (copies collapse, conflicting keys within the batch and orphan
foreign keys are quarantined, campaign date text must parse). Rows of keyed tables replace the stored row of
the same key or are inserted; marketing_spend, which has no key, is appended. Nothing is deleted.

Keyed tables are stored in buckets of a hash of their keys. A batch rewrites the buckets that hold its keys and
nothing else: a snapshot's manifest names the folder of every bucket, and those of unchanged buckets lie in
earlier snapshots. Stored and new rows of a table meet in one shuffle, which is dealt over tasks by the hash that also picks
the bucket, so that a task writes to one bucket and a large bucket is written by several tasks. How each row changed is
written beside it (`_change`) and counted from there.

State under `dest`: a folder per batch in `snapshots/` with its checked rows, changed buckets, manifest and
report, and the commit log `_applied/`, one row per applied batch, written last. A batch id already in the log is
skipped, so reapplying changes nothing; a run stopped before its commit leaves the previous snapshot current and
is simply run again. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from revlens.sources.tables import LOAD_ORDER, PRIMARY_KEYS, WAREHOUSE_SCHEMAS, table_path
from revlens.sources.warehouse import check_rows, typed_rows

#: Buckets per keyed table of a new warehouse; choose as many as keep one bucket of the largest table near a gigabyte.
BUCKETS = 16
#: Rows that one task merges and writes.
ROWS_PER_TASK = 1_000_000
#: `hashed_by` names the function that deals keys into buckets; warehouses that don't tell use xxhash64.
LOG_SCHEMA = "batch_id string, seq bigint, snapshot string, buckets int, hashed_by string"
MANIFEST_SCHEMA = "table_name string, bucket int, path string"
REPORT_SCHEMA = "table_name string, rows_inserted bigint, rows_updated bigint, rows_total bigint"

Manifest = dict[str, dict[int, str]]  # table -> bucket -> folder


def _log(spark: SparkSession, dest: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{dest.rstrip('/')}/_applied")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def _latest(log: DataFrame) -> Row | None:
    return log.orderBy(F.desc("seq")).first()


def _commit(spark: SparkSession, dest: str, batch_id: str, seq: int, snapshot: str, buckets: int, hashed_by: str) -> None:
    spark.createDataFrame([(batch_id, seq, snapshot, buckets, hashed_by)], LOG_SCHEMA).write.mode("append").parquet(f"{dest}/_applied")


def _report(spark: SparkSession, snapshot: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{snapshot}/_report")


def read_manifest(spark: SparkSession, dest: str) -> Manifest:
    """The folder of each bucket of each table after the last committed batch."""
    last = _latest(_log(spark, dest))
    out: Manifest = {}
    if last is not None:
        for r in spark.read.schema(MANIFEST_SCHEMA).parquet(f"{last.snapshot}/_manifest").collect():
            out.setdefault(r.table_name, {})[r.bucket] = r.path
    return out


def _read(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Bucket folders of a table, read with its declared schema."""
    reader = spark.read.schema(WAREHOUSE_SCHEMAS[name])
    return reader.parquet(*paths) if paths else spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])


def _is_orphan() -> Column:
    return F.coalesce(F.col("_reason").startswith("orphan_"), F.lit(False))


def _incoming(name: str, raw: DataFrame | None, held: DataFrame | None) -> DataFrame | None:
    """Typed rows to check: the batch's, and those held back earlier because their parent had not arrived yet."""
    key = list(PRIMARY_KEYS.get(name, ()))
    rows = typed_rows(name, raw) if raw is not None else None
    if held is not None:
        retry = held.where(_is_orphan()).drop("_reason", "_bucket").withColumn("_bad_date", F.lit(False))
        if rows is not None and key:
            retry = retry.join(rows.select(*key), key, "left_anti")
        rows = retry if rows is None else rows.unionByName(retry)
    return rows


def _merged(name: str, stored: DataFrame, valid: DataFrame, tasks: int) -> DataFrame:
    """The stored rows of a keyed table with a batch's valid rows in place of those with the same key. `_change` is "inserted", or
    "updated" where some value changed, else NULL."""
    key = list(PRIMARY_KEYS[name])
    row = F.struct(*[c for c in WAREHOUSE_SCHEMAS[name].names if c not in key])
    columns = WAREHOUSE_SCHEMAS[name].names
    rows = stored.select(*columns, F.lit(False).alias("_new")).union(valid.select(*columns, F.lit(True))).repartition(tasks, *key)
    of_key = Window.partitionBy(*key).orderBy("_new")  # at most a stored and a new row
    rows = rows.withColumns({"_old": F.lag(row).over(of_key), "_replaced": F.lead("_new").over(of_key).isNotNull()}).where("not _replaced")
    change = F.when(F.col("_new") & F.col("_old").isNull(), "inserted").when(F.col("_new") & ~F.col("_old").eqNullSafe(row), "updated")
    return rows.select(*columns, change.alias("_change"))


def apply_batch(spark: SparkSession, dest: str, batch_id: str, batch: dict[str, DataFrame],
                buckets: int = BUCKETS) -> DataFrame:
    """Apply one raw batch (table name -> raw rows; absent tables are unchanged) and return its report.

    Rows held back as orphans by earlier batches are retried, so once every parent has arrived the tables
    equal a full load of all batches, later batches winning per key. `buckets` counts for the first batch only.
    """
    dest = dest.rstrip("/")
    log = _log(spark, dest)
    done = log.where(F.col("batch_id") == batch_id).first()
    if done is not None:
        return _report(spark, done.snapshot)
    last = _latest(log)
    seq, buckets, hashed_by = (last.seq + 1, last.buckets, last.hashed_by or "xxhash64") if last is not None else (1, buckets, "hash")
    manifest = read_manifest(spark, dest)
    totals = {r.table_name: r.rows_total for r in _report(spark, last.snapshot).collect()} if last is not None else {}
    snapshot = f"{dest}/snapshots/{seq:08d}-{uuid.uuid4().hex}"
    refreshed: dict[str, DataFrame] = {}
    changes: list[DataFrame] = []
    hashed = {"hash": F.hash, "xxhash64": F.xxhash64}[hashed_by]
    for name in LOAD_ORDER:
        columns = [f.name for f in WAREHOUSE_SCHEMAS[name].fields]
        key = list(PRIMARY_KEYS.get(name, ()))
        waiting = manifest.get(f"_held/{name}", {}).get(0)
        rows = _incoming(name, batch.get(name), spark.read.parquet(waiting) if waiting else None)
        if rows is not None:
            bucket = F.pmod(hashed(*key), F.lit(buckets)) if key else F.lit(seq)
            path = table_path(f"{snapshot}/_checked", name)
            (check_rows(name, rows, refreshed, collapse_copies=bool(key)).select(*columns, "_reason", bucket.cast("int").alias("_bucket"))
             .write.parquet(path))
            checked = spark.read.parquet(path)
            found = checked.agg(F.collect_set(F.when(F.col("_reason").isNull(), F.col("_bucket"))).alias("touched"),
                                F.count_if(_is_orphan()).alias("held"), F.count("*").alias("rows")).first()  # at most one number per bucket
            manifest[f"_held/{name}"] = {0: path} if found.held else {}
            if found.touched:
                stored_in = manifest.setdefault(name, {})
                stored = _read(spark, name, [stored_in[b] for b in found.touched if b in stored_in])
                valid = checked.where(F.col("_reason").isNull()).drop("_reason")
                if key:
                    tasks = len(found.touched) * (1 + (totals.get(name, 0) + found.rows) // (ROWS_PER_TASK * buckets))
                    tasks = buckets * -(-tasks // buckets)  # a multiple, so that a task's rows lie in one bucket
                    merged = _merged(name, stored, valid, tasks).withColumn("_bucket", bucket.cast("int"))
                else:
                    merged = valid.withColumn("_change", F.lit("inserted"))
                merged.write.partitionBy("_bucket").parquet(table_path(snapshot, name))
                stored_in.update({b: f"{table_path(snapshot, name)}/_bucket={b}" for b in found.touched})
                changes.append(spark.read.schema("_change string").parquet(table_path(snapshot, name)).select(F.lit(name).alias("table_name"), "_change"))
        refreshed[name] = _read(spark, name, list(manifest.get(name, {}).values()))
    by_table: dict[str, tuple[int, int]] = {}
    if changes:
        counted = reduce(DataFrame.union, changes).groupBy("table_name").agg(
            F.count_if(F.col("_change") == "inserted").alias("inserted"), F.count_if(F.col("_change") == "updated").alias("updated"))
        by_table = {r.table_name: (r.inserted, r.updated) for r in counted.collect()}  # one row per table
    report = [(name, *by_table.get(name, (0, 0)), totals.get(name, 0) + by_table.get(name, (0, 0))[0]) for name in LOAD_ORDER]
    spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1).write.parquet(f"{snapshot}/_report")
    entries = [(name, b, path) for name, folders in manifest.items() for b, path in folders.items()]
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{snapshot}/_manifest")
    _commit(spark, dest, batch_id, seq, snapshot, buckets, hashed_by)
    return _report(spark, snapshot)


def incremental_refresh(spark: SparkSession, dest: str, batches: list[tuple[str, dict[str, DataFrame]]]) -> DataFrame:
    """Apply ordered batches (batch id, tables); returns the report of the last batch."""
    report = None
    for batch_id, tables in batches:
        report = apply_batch(spark, dest, batch_id, tables)
    if report is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return report


def current_tables(spark: SparkSession, dest: str) -> dict[str, DataFrame]:
    """The refreshed warehouse as it stands after the last committed batch."""
    manifest = read_manifest(spark, dest)
    return {name: _read(spark, name, list(manifest.get(name, {}).values())) for name in LOAD_ORDER}
