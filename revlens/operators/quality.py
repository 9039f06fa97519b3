"""Data quality: campaign date parsing, key and type checks, copy removal and the integrity report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.dates import parse_date_text
from revlens.sources.tables import (ALL_TABLES, FOREIGN_KEYS, PEOPLE_FOREIGN_KEYS, PRIMARY_KEYS, WAREHOUSE_SCHEMAS,
                                    ForeignKey)

# Inclusive row-count bands per table for the integrity report.
ROW_BANDS: dict[str, tuple[int, int]] = {
    "campaigns": (1, 100_000),
    "marketing_spend": (1, 1_000_000),
    "accounts": (1, 1_000_000),
    "customers": (1, 1_000_000),
    "subscriptions": (1, 1_000_000),
    "product_usage": (1, 50_000_000),
    "support_tickets": (1, 1_000_000),
    "nps_scores": (1, 1_000_000),
    "churn_events": (0, 1_000_000),
    "leads": (1, 5_000_000),
    "opportunities": (1, 1_000_000),
    "sales_activities": (1, 10_000_000),
    "sales_reps": (1, 1_000),
    "contacts": (1, 5_000_000),
}

ALL_FOREIGN_KEYS = FOREIGN_KEYS + PEOPLE_FOREIGN_KEYS


def normalize_dates(df: DataFrame, cols) -> DataFrame:
    """Replace text date columns written M/D/YYYY or YYYY-MM-DD by dates (NULL where neither fits)."""
    return df.withColumns({c: parse_date_text(F.col(c)) for c in cols})


def campaign_dates(campaigns: DataFrame) -> DataFrame:
    """Campaign start and end dates from text written M/D/YYYY or YYYY-MM-DD; NULL end = evergreen."""
    return campaigns.select("campaign_id", parse_date_text(F.col("start_date")).alias("start_date"),
                            parse_date_text(F.col("end_date")).alias("end_date"))


def dedupe_activities(activities: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """The activity log without double-emitted rows: rows equal in every column collapse into one.

    With `subset`, rows equal in those columns collapse and the one with the lowest activity_id is kept
    (a partial min-by aggregate, so a repeated key is folded map-side).
    """
    if not subset:
        return activities.dropDuplicates()
    keep = F.min_by(F.struct(*[F.col(c) for c in activities.columns]), F.col("activity_id"))
    return activities.groupBy(*subset).agg(keep.alias("_row")).select("_row.*")


def copies_removed(raw: DataFrame, deduped: DataFrame) -> DataFrame:
    """One row: input rows, output rows and the copies removed between them."""
    counts = raw.agg(F.count(F.lit(1)).alias("rows_in")).unionByName(
        deduped.agg(F.count(F.lit(1)).alias("rows_out")), allowMissingColumns=True)
    return counts.agg(F.sum("rows_in").alias("rows_in"), F.sum("rows_out").alias("rows_out")).withColumn(
        "copies_removed", F.col("rows_in") - F.col("rows_out"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_keys(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]] = PRIMARY_KEYS) -> DataFrame:
    """Per keyed table: rows with a NULL key part and key values held by more than one row."""
    parts = []
    for name, cols in keys.items():
        if name not in tables:
            continue
        df = tables[name]
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        nulls = df.agg(F.count_if(any_null).alias("null_keys"))
        dupes = (df.where(~any_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                 .agg(F.count_if(F.col("_n") > 1).alias("duplicate_keys")))
        folded = nulls.select("null_keys", F.lit(None).cast("bigint").alias("duplicate_keys")).unionByName(
            dupes.select(F.lit(None).cast("bigint").alias("null_keys"), "duplicate_keys"))
        parts.append(folded.agg(F.sum("null_keys").alias("null_keys"), F.sum("duplicate_keys").alias("duplicate_keys"))
                     .select(F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                             F.col("null_keys").cast("bigint"), F.col("duplicate_keys").cast("bigint")))
    return _union_all(parts).withColumn(
        "status", F.when((F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0), "OK").otherwise("VIOLATION"))


def check_types(spark: SparkSession, tables: dict[str, DataFrame],
                declared: dict[str, T.StructType] = WAREHOUSE_SCHEMAS) -> DataFrame:
    """Per column of every table: the declared warehouse type and the non-NULL values that do not convert.

    Campaign date text converts when it is a real calendar date written M/D/YYYY or YYYY-MM-DD with no
    surrounding blanks. Other columns are already stored in their declared types and are checked by a cast
    that must keep every non-NULL value.
    """
    parts = []
    for name, schema in declared.items():
        if name not in tables:
            continue
        df = tables[name]
        counts = []
        for field in schema.fields:
            src = F.col(field.name)
            if isinstance(field.dataType, T.DateType) and dict(df.dtypes).get(field.name) == "string":
                converted = parse_date_text(src)
            else:
                converted = src.try_cast(field.dataType)
            counts.append(F.count_if(src.isNotNull() & converted.isNull()).alias(field.name))
        parts.append(df.agg(*counts).select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("declared_type"), F.col(f.name).alias("bad_values"))
            for f in schema.fields]))))
    return _union_all(parts).withColumn("status", F.when(F.col("bad_values") == 0, "OK").otherwise("BAD"))


def orphan_keys(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """(key, n): non-NULL keys of the child that match no parent key, and the child's rows with each. Rows are counted
    by key before the join, so a key with many rows crosses the network once per task."""
    keys = parent.select(F.col(fk.parent_column).alias(fk.column)).where(F.col(fk.column).isNotNull())
    counts = child.where(F.col(fk.column).isNotNull()).groupBy(fk.column).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(keys, fk.column, "left_anti")


_CHECK_SCHEMA = "check_type string, target string, observed bigint, status string"


def check_presence(spark: SparkSession, tables: dict[str, DataFrame | None], expected=ALL_TABLES) -> DataFrame:
    """One row per expected table: OK with its row count, or MISSING."""
    parts = [spark.createDataFrame([("presence", n, None, "MISSING") for n in expected if tables.get(n) is None],
                                   _CHECK_SCHEMA)]
    for name in expected:
        df = tables.get(name)
        if df is not None:
            parts.append(df.agg(F.count(F.lit(1)).alias("observed")).select(
                F.lit("presence").alias("check_type"), F.lit(name).alias("target"), "observed",
                F.lit("OK").alias("status")))
    return _union_all(parts)


def check_row_bands(spark: SparkSession, tables: dict[str, DataFrame | None],
                    bands: dict[str, tuple[int, int]] = ROW_BANDS) -> DataFrame:
    """One row per banded table: OK when its row count lies inside the inclusive band, OUT OF RANGE
    otherwise, TABLE MISSING when absent."""
    parts = [spark.createDataFrame([("row_band", n, None, "TABLE MISSING") for n in bands if tables.get(n) is None],
                                   _CHECK_SCHEMA)]
    for name, (lo, hi) in bands.items():
        df = tables.get(name)
        if df is not None:
            parts.append(df.agg(F.count(F.lit(1)).alias("observed")).select(
                F.lit("row_band").alias("check_type"), F.lit(name).alias("target"), "observed",
                F.when(F.col("observed").between(lo, hi), "OK").otherwise("OUT OF RANGE").alias("status")))
    return _union_all(parts)


def check_foreign_keys(spark: SparkSession, tables: dict[str, DataFrame | None],
                       foreign_keys=ALL_FOREIGN_KEYS) -> DataFrame:
    """One row per foreign key: child rows whose non-NULL key has no parent (OK at 0, else ORPHANS), or
    TABLE MISSING when either side is absent. Each check is an anti-join."""
    missing = [("foreign_key", fk.label, None, "TABLE MISSING") for fk in foreign_keys
               if tables.get(fk.child) is None or tables.get(fk.parent) is None]
    parts = [spark.createDataFrame(missing, _CHECK_SCHEMA)]
    for fk in foreign_keys:
        child, parent = tables.get(fk.child), tables.get(fk.parent)
        if child is None or parent is None:
            continue
        parts.append(orphan_keys(child, parent, fk).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("observed")).select(
            F.lit("foreign_key").alias("check_type"), F.lit(fk.label).alias("target"), "observed",
            F.when(F.col("observed") == 0, "OK").otherwise("ORPHANS").alias("status")))
    return _union_all(parts)


def integrity_report(spark: SparkSession, tables: dict[str, DataFrame | None],
                     expected=ALL_TABLES, bands: dict[str, tuple[int, int]] = ROW_BANDS,
                     foreign_keys=ALL_FOREIGN_KEYS) -> DataFrame:
    """Presence, row-band and orphan-key checks over the raw tables, every check run, one row each.

    `tables` maps a name to its DataFrame, or to None when the table is missing. All counts are built into
    one plan, so the report is a single job however many checks there are.
    """
    return (check_presence(spark, tables, expected)
            .unionByName(check_row_bands(spark, tables, {n: b for n, b in bands.items() if n in expected}))
            .unionByName(check_foreign_keys(spark, tables, foreign_keys)))


class IntegrityError(RuntimeError):
    """Raised when an integrity report holds a status other than OK."""


def enforce_integrity(report: DataFrame) -> DataFrame:
    """Fail the run when any check of the report is not OK; returns the report otherwise."""
    failed = report.where(F.col("status") != "OK").select("check_type", "target", "status").collect()
    if failed:
        listing = ", ".join(f"{r.check_type} {r.target}: {r.status}" for r in failed)
        raise IntegrityError(f"integrity checks failed: {listing}")
    return report


# Reference SQL (DuckDB, tables registered as views under their names).

CAMPAIGN_DATES_SQL = """
SELECT campaign_id,
  CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE)
       WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE)
  END AS start_date,
  CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE)
       WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE)
  END AS end_date
FROM campaigns
"""

DEDUPE_ACTIVITIES_SQL = "SELECT DISTINCT * FROM sales_activities"


def _primary_key_sql() -> str:
    parts = []
    for name, cols in PRIMARY_KEYS.items():
        any_null = " OR ".join(f"{c} IS NULL" for c in cols)
        key = ", ".join(cols)
        parts.append(
            f"SELECT '{name}' AS table_name, '{','.join(cols)}' AS key_columns, "
            f"(SELECT COUNT(*) FROM {name} WHERE {any_null}) AS null_keys, "
            f"(SELECT COUNT(*) FROM (SELECT {key} FROM {name} WHERE NOT ({any_null}) GROUP BY {key} HAVING COUNT(*) > 1))"
            f" AS duplicate_keys")
    body = "\nUNION ALL ".join(parts)
    return (f"SELECT *, CASE WHEN null_keys = 0 AND duplicate_keys = 0 THEN 'OK' ELSE 'VIOLATION' END AS status "
            f"FROM ({body})")


CHECK_PRIMARY_KEYS_SQL = _primary_key_sql()


def _integrity_sql() -> str:
    parts = [f"SELECT 'presence' AS check_type, '{t}' AS target, COUNT(*) AS observed, 'OK' AS status FROM {t}"
             for t in ALL_TABLES]
    parts += [f"SELECT 'row_band', '{t}', COUNT(*), CASE WHEN COUNT(*) BETWEEN {lo} AND {hi} THEN 'OK' "
              f"ELSE 'OUT OF RANGE' END FROM {t}" for t, (lo, hi) in ROW_BANDS.items()]
    parts += [f"SELECT 'foreign_key', '{fk.label}', COUNT(*), CASE WHEN COUNT(*) = 0 THEN 'OK' ELSE 'ORPHANS' END "
              f"FROM {fk.child} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
              f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})" for fk in ALL_FOREIGN_KEYS]
    return "\nUNION ALL ".join(parts)


INTEGRITY_REPORT_SQL = _integrity_sql()
