"""Typed warehouse loads: raw tables in, checked and typed tables out, rejected rows quarantined.

A load never edits stored tables in place. Every run writes a complete snapshot folder,
`<dest>/snapshots/<run_id>/<table>.parquet`, with rejected rows under `_quarantine/<table>.parquet`, and only
once every table has been read, checked and written does it record the snapshot as current in
`<dest>/_current`. A failed or interrupted run therefore leaves the previous snapshot in force, and a rerun
on the same input writes the same tables. Children are checked against the parents written in the same
snapshot (read back from storage, which also cuts the lineage between tables).
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.dates import parse_date_text
from revlens.functions.keys import key_text, spread_key
from revlens.sources.tables import (FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS, RAW_SCHEMAS, WAREHOUSE_SCHEMAS,
                                    read_table, table_path)

# Tables whose exact copies collapse to one row on load.
COLLAPSE_COPIES = ("sales_activities", "product_usage")


def typed_rows(name: str, raw: DataFrame) -> DataFrame:
    """Cast a raw table to its warehouse types; `_bad_date` marks campaign date text that fits no format."""
    schema = WAREHOUSE_SCHEMAS[name]
    if name != "campaigns":
        return raw.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).withColumn("_bad_date", F.lit(False))
    bad = F.lit(False)
    cols = []
    for f in schema.fields:
        if f.name in ("start_date", "end_date"):
            parsed = parse_date_text(F.col(f.name))
            bad = bad | (F.col(f.name).isNotNull() & parsed.isNull())
            cols.append(parsed.alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType))
    return raw.select(*cols, bad.alias("_bad_date"))


def check_rows(name: str, typed: DataFrame, parents: dict[str, DataFrame], collapse_copies: bool = False) -> DataFrame:
    """Tag every row with the first reason it must be rejected (`_reason`, NULL when it loads).

    Reasons: bad_date, null_key, duplicate_key (the key sits on two different rows: all of them go), and
    orphan_<column> (a non-NULL foreign key matching no loaded parent row). Rows are hash-partitioned on the
    primary key once; copy removal and the per-key row count both reuse that partitioning, so the checks
    cost one shuffle plus one join per foreign key (adaptive execution broadcasts small parents). Rows without a
    foreign key spread over all tasks of its join. Exact copies collapse in the tables that are known for them, or if asked.
    """
    df = typed
    key = list(PRIMARY_KEYS.get(name, ()))
    if key:
        df = df.repartition(*key)
    if collapse_copies or name in COLLAPSE_COPIES:
        df = df.dropDuplicates()
    reason = F.when(F.col("_bad_date"), F.lit("bad_date"))
    if key:
        null_key = F.lit(False)
        for c in key:
            null_key = null_key | F.col(c).isNull()
        reason = reason.when(null_key, F.lit("null_key"))
        df = df.withColumn("_rows_with_key", F.count(F.lit(1)).over(Window.partitionBy(*key)))
        reason = reason.when(F.col("_rows_with_key") > 1, F.lit("duplicate_key"))
    for fk in FOREIGN_KEYS:
        if fk.child != name or fk.parent not in parents:
            continue
        known = parents[fk.parent].select(key_text(fk.parent_column).alias("_key"), F.lit(True).alias(f"_has_{fk.column}"))
        df = df.withColumn("_key", spread_key(fk.column, *typed.columns)).join(known, "_key", "left").drop("_key")
        reason = reason.when(F.col(fk.column).isNotNull() & F.col(f"_has_{fk.column}").isNull(),
                             F.lit(f"orphan_{fk.column}"))
    return df.withColumn("_reason", reason)


def write_checked(checked: DataFrame, columns: list[str], table_dest: str, quarantine_dest: str) -> None:
    """Write the loaded rows and the rejected rows (with `reject_reason`) of one checked table.

    The checked rows are persisted (spilling to disk as needed) so the checks run once for both outputs.
    """
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(F.col("_reason").isNull()).select(*columns).write.mode("overwrite").parquet(table_dest)
        (checked.where(F.col("_reason").isNotNull()).select(*columns, F.col("_reason").alias("reject_reason"))
         .write.mode("overwrite").parquet(quarantine_dest))
    finally:
        checked.unpersist()


def current_snapshot(spark: SparkSession, dest: str) -> str | None:
    """The warehouse folder of the committed snapshot under `dest`, or None before the first load."""
    try:
        row = spark.read.parquet(f"{dest.rstrip('/')}/_current").orderBy(F.desc("committed_seq")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row.snapshot if row else None


def commit_snapshot(spark: SparkSession, dest: str, snapshot: str, seq: int) -> None:
    """Record `snapshot` as current. The pointer is tiny and written last; readers take the highest seq."""
    (spark.createDataFrame([(seq, snapshot)], "committed_seq bigint, snapshot string")
     .write.mode("append").parquet(f"{dest.rstrip('/')}/_current"))


def next_seq(spark: SparkSession, dest: str) -> int:
    try:
        row = spark.read.parquet(f"{dest.rstrip('/')}/_current").agg(F.max("committed_seq")).first()
        return int(row[0] or 0) + 1
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return 1
        raise


def read_raw(spark: SparkSession, raw_folder: str, name: str, source_format: str = "parquet") -> DataFrame:
    """One raw table: `<folder>/<table>.parquet`, or with source_format='csv' the strict typed CSV scan of
    `<folder>/<table>.csv` (a file or a folder of files)."""
    if source_format == "csv":
        from revlens.sources.extract import load_csv
        return load_csv(spark, f"{raw_folder.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name])
    return read_table(spark, raw_folder, name, RAW_SCHEMAS[name])


def quarantine_schema(name: str) -> T.StructType:
    """Schema of a table's quarantined rows: its warehouse columns plus the reason it was rejected."""
    return T.StructType(WAREHOUSE_SCHEMAS[name].fields + [T.StructField("reject_reason", T.StringType(), True)])


def _tagged_counts(frames: dict[str, DataFrame], label: str) -> DataFrame:
    """Row count of every frame in one grouped aggregate: each frame contributes only its table name, so
    the scans read no columns and all counts share one shuffle."""
    parts = [df.select(F.lit(name).alias("table_name")) for name, df in frames.items()]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return tagged.groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias(label))


def load_warehouse(spark: SparkSession, raw_folder: str, dest: str, tables=LOAD_ORDER,
                   source_format: str = "parquet") -> DataFrame:
    """Load the raw tables of `raw_folder` into a new typed snapshot under `dest` and report per table.

    Returns (table_name, rows_read, rows_loaded, rows_rejected); rows_read - rows_loaded - rows_rejected is
    the number of exact copies removed. The report is read from the written snapshot.
    """
    dest = dest.rstrip("/")
    snapshot = f"{dest}/snapshots/{uuid.uuid4().hex}"
    raws = {name: read_raw(spark, raw_folder, name, source_format) for name in tables}
    loaded: dict[str, DataFrame] = {}
    for name in [t for t in LOAD_ORDER if t in raws]:
        checked = check_rows(name, typed_rows(name, raws[name]), loaded)
        columns = [f.name for f in WAREHOUSE_SCHEMAS[name].fields]
        write_checked(checked, columns, table_path(snapshot, name), table_path(f"{snapshot}/_quarantine", name))
        loaded[name] = read_table(spark, snapshot, name, WAREHOUSE_SCHEMAS[name])
    commit_snapshot(spark, dest, snapshot, next_seq(spark, dest))
    read = _tagged_counts({n: raws[n] for n in raws}, "rows_read")
    kept = _tagged_counts({n: loaded[n] for n in raws}, "rows_loaded")
    rejected = _tagged_counts({n: read_table(spark, f"{snapshot}/_quarantine", n, quarantine_schema(n)) for n in raws},
                              "rows_rejected")
    out = (read.join(kept, "table_name", "left").join(rejected, "table_name", "left")
           .select("table_name", "rows_read", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
                   F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected")))
    return out
