"""CSV extracts: the fiscal-year KPI files and the mart export, with read-back checks.

CSV is written UTF-8 with one header row. NULL is an empty unquoted field and an empty string is a quoted
empty field, so the two survive a round trip; quotes inside values are doubled and values may span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE = {"header": "true", "escape": '"', "quoteAll": "false", "emptyValue": '""', "nullValue": "",
             "encoding": "UTF-8", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Reading: an unquoted empty field is NULL and a quoted empty field is an empty string. Spark's reader only
# keeps the two apart when nullValue is not the empty string, so it is set to a text that never occurs.
NEVER_NULL_TEXT = "\u0000null\u0000"
CSV_READ = {"header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST", "encoding": "UTF-8",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "nullValue": NEVER_NULL_TEXT,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

KPI_SCHEMA = T.StructType([
    T.StructField("fiscal_year", T.IntegerType()), T.StructField("new_leads", T.LongType()),
    T.StructField("mqls", T.LongType()), T.StructField("sqls", T.LongType()),
    T.StructField("lead_to_mql_pct", T.DecimalType(10, 4)), T.StructField("mql_to_sql_pct", T.DecimalType(10, 4)),
    T.StructField("pipeline_bookings", T.DecimalType(22, 2)), T.StructField("avg_deal_size", T.DoubleType()),
    T.StructField("arr_start", T.DecimalType(38, 2)), T.StructField("arr_end", T.DecimalType(38, 2)),
    T.StructField("net_dollar_retention_pct", T.DecimalType(38, 2)),
])


def write_csv(df: DataFrame, dest: str) -> None:
    """Replace `dest` with `df` as header-led CSV files."""
    df.write.mode("overwrite").options(**CSV_WRITE).csv(dest)


def read_csv(spark: SparkSession, src: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by `write_csv` back with an explicit schema."""
    return spark.read.options(**CSV_READ).schema(schema).csv(src)


def write_fiscal_year_kpis(kpis: DataFrame, dest: str) -> None:
    """One combined CSV of all years under `dest/combined` and one CSV per fiscal year under
    `dest/by_year/year=<y>` (each file keeps its fiscal_year column). The extract has one row per year, so
    single files are cheap; the per-year files are cut from the written combined file, so the KPIs are
    computed once."""
    write_csv(kpis.coalesce(1), f"{dest}/combined")
    combined = read_csv(kpis.sparkSession, f"{dest}/combined", kpis.schema)
    (combined.withColumn("year", F.col("fiscal_year")).repartition("year").write.mode("overwrite")
     .options(**CSV_WRITE).partitionBy("year").csv(f"{dest}/by_year"))


def _checksum_columns(df: DataFrame) -> list:
    cols = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.array(*[c.isNull() for c in cols])  # the hash itself skips NULLs
    first = F.xxhash64(*cols, nulls).cast("decimal(38,0)")
    second = F.xxhash64(F.lit("revlens-second-hash"), *cols, nulls).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("rows"), F.sum(first).alias("h1"), F.sum(second).alias("h2")]


def row_checksum(df: DataFrame) -> DataFrame:
    """One row: the row count and two order-independent checksums of the multiset of rows.

    Each row is hashed twice (two independent 64-bit hashes, NULLs included) and the hashes are summed as
    exact decimals, so the result is a partial aggregate with no shuffle however large the table is; two
    tables with equal counts and checksums hold the same rows with the same multiplicities except with
    probability around 2^-128.
    """
    return df.agg(*_checksum_columns(df))


def compare_round_trip(original: DataFrame, read_back: DataFrame) -> tuple[int, int, bool]:
    """(rows written, rows read back, whether both hold the same rows, order aside)."""
    a = row_checksum(original).first()
    b = row_checksum(read_back).first()
    return a.rows, b.rows, (a.rows, a.h1, a.h2) == (b.rows, b.h1, b.h2)


def write_csv_checked(spark: SparkSession, df: DataFrame, dest: str) -> tuple[int, int]:
    """Write `df` as CSV to `dest`, read it back and confirm the same rows came back (order aside).

    Both sides are reduced to a row count and two row checksums by shuffle-free aggregates. Returns
    (rows written, rows read back); raises when the two differ.
    """
    write_csv(df, dest)
    written, read_back, same = compare_round_trip(df, read_csv(spark, dest, df.schema))
    if not same:
        raise ValueError(f"{dest} did not read back unchanged")
    return written, read_back


def export_marts(spark: SparkSession, marts: dict[str, DataFrame], dest: str) -> DataFrame:
    """Write each mart as CSV under `dest/<mart>`, replacing any earlier export, then read every folder back
    with the mart's schema and check the rows came back unchanged (order aside).

    Returns (mart, rows_written, rows_read_back); raises if a mart does not read back identically.
    """
    rows = []
    for name, mart in marts.items():
        folder = f"{dest.rstrip('/')}/{name}"
        written, read_back = write_csv_checked(spark, mart, folder)
        rows.append((name, written, read_back))
    return spark.createDataFrame(rows, "mart string, rows_written bigint, rows_read_back bigint")
