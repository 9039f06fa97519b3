"""Data-quality jobs over a warehouse folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import quality
from revlens.session import work_dir
from revlens.sources.tables import ALL_TABLES, PRIMARY_KEYS, RAW_TABLES, Warehouse, read_table, table_exists

logger = logging.getLogger("revlens")


def campaign_dates(spark: SparkSession, path: str) -> DataFrame:
    return quality.campaign_dates(Warehouse(spark, path).campaigns)


def dedupe_activities(spark: SparkSession, path: str, dest: str | None = None) -> DataFrame:
    """Write the activity log without copies to `dest` (default: a fresh folder under the shared checkpoint
    folder), write and log how many copies were removed, and return the written table.

    The count is one row (rows_in, rows_out, copies_removed) in the folder `<dest>_copies_removed`.

    Writing once means the deduplicating shuffle runs once; both row counts then come from parquet
    metadata.
    """
    raw = Warehouse(spark, path).sales_activities
    dest = dest or work_dir(spark, "activities")
    quality.dedupe_activities(raw).write.mode("overwrite").parquet(dest)
    clean = spark.read.schema(raw.schema).parquet(dest)
    counts = f"{dest.rstrip('/')}_copies_removed"
    quality.copies_removed(raw, clean).write.mode("overwrite").parquet(counts)
    report = spark.read.parquet(counts).first()
    logger.info("activity log: %d rows in, %d rows out, %d copies removed",
                report.rows_in, report.rows_out, report.copies_removed)
    return clean


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_primary_keys(Warehouse(spark, path).tables(tuple(PRIMARY_KEYS)))


def check_types(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_types(spark, Warehouse(spark, path).tables(RAW_TABLES))


def integrity_report(spark: SparkSession, path: str, expected=ALL_TABLES, enforce: bool = False) -> DataFrame:
    """Every presence, band and orphan-key check, all run before any verdict. With `enforce`, the run
    fails (IntegrityError) when a check is not OK, as a gate in front of a load."""
    tables = {n: (read_table(spark, path, n) if table_exists(spark, path, n) else None) for n in expected}
    report = quality.integrity_report(spark, tables, expected)
    if not enforce:
        return report
    stored = f"{work_dir(spark, 'integrity')}/report"  # kept for whoever looks into the failure
    report.write.parquet(stored)
    return quality.enforce_integrity(spark.read.parquet(stored))
