"""Merge accounts that were entered more than once, and move everything that names them to the account that stays.

Accounts with one web domain, outer spaces and case aside, are one company; the smallest account_id stays. An account without
a domain stays as it is. The merged tables are written to a new folder, the given ones are only read, so a stopped run is
simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.keys import key_text, spread_key
from revlens.sources.tables import Warehouse, table_path

#: Tables that name accounts, with columns that tell their rows apart
MOVED = {"contacts": "contact_id", "customers": "customer_id", "leads": "lead_id", "opportunities": "opportunity_id", "sales_activities": "activity_id"}


def surviving_accounts(accounts: DataFrame) -> DataFrame:
    """(account_id, surviving_id, group_accounts) of every account.

    Domains that over a thousandth of the accounts share are fewer than a thousand. They are broadcast, so that their accounts, like
    those without a domain, don't meet in one task.
    """
    text = F.lower(F.trim("domain"))
    rows = accounts.select("account_id", F.when(text != "", text).alias("_domain"))
    groups = (rows.where("_domain is not null").groupBy("_domain").agg(F.min("account_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1"))
    total = rows.agg(F.count("*").alias("_all"))
    common = groups.crossJoin(F.broadcast(total)).where("_n * 1000 > _all").select("_domain", F.col("_first").alias("_common_first"), F.col("_n").alias("_common_n"))  # one row
    rows = rows.join(F.broadcast(common), "_domain", "left")
    alone = F.concat(F.lit(" "), F.xxhash64("account_id").cast("string"))  # no domain begins with a space
    rows = rows.withColumn("_domain", F.coalesce(F.when(F.col("_common_n").isNull(), F.col("_domain")), alone)).join(groups, "_domain", "left")
    return rows.select("account_id", F.coalesce("_common_first", "_first", "account_id").alias("surviving_id"),
                       F.coalesce("_common_n", "_n", F.lit(1)).cast("bigint").alias("group_accounts"))


def merged_accounts(accounts: DataFrame, survivors: DataFrame) -> DataFrame:
    """One row per company: the values of the account that stays; where it has none, those of the smallest account_id that has one."""
    values = [c for c in accounts.columns if c != "account_id"]
    rows = accounts.join(survivors.select("account_id", "surviving_id"), "account_id")
    filled = [F.min(F.when(F.col(c).isNotNull(), F.struct("account_id", c)))[c].alias(c) for c in values]
    return rows.groupBy("surviving_id").agg(*filled).select(F.col("surviving_id").alias("account_id"), *values).select(*accounts.columns)


def moved_rows(df: DataFrame, row_id: str, survivors: DataFrame) -> DataFrame:
    """The table with surviving account ids; rows without an account, or with an unknown one, stay as they are."""
    moves = survivors.where("account_id <> surviving_id").select(key_text("account_id").alias("_key"), "surviving_id")
    rows = df.withColumn("_key", spread_key("account_id", row_id)).join(moves, "_key", "left")
    return rows.withColumn("account_id", F.coalesce("surviving_id", "account_id")).select(*df.columns)


def merge_duplicate_accounts(spark: SparkSession, wh: Warehouse, dest: str) -> DataFrame:
    """Write the six merged tables under dest and return, for each old account, where it went and how many rows moved with it."""
    wh.accounts.transform(surviving_accounts).write.parquet(f"{dest}/_survivors")
    survivors = spark.read.schema("account_id bigint, surviving_id bigint, group_accounts bigint").parquet(f"{dest}/_survivors")
    merged_accounts(wh.accounts, survivors).write.parquet(table_path(dest, "accounts"))
    named = None
    for name, row_id in MOVED.items():
        table = wh.table(name)
        moved_rows(table, row_id, survivors).write.parquet(table_path(dest, name))
        counts = table.where("account_id is not null").groupBy("account_id").agg(F.count("*").alias("_rows"))
        named = counts if named is None else named.unionByName(counts)
    named = named.groupBy("account_id").agg(F.sum("_rows").alias("_rows"))
    moved = F.when(F.col("account_id") != F.col("surviving_id"), F.col("_rows"))
    return survivors.join(named, "account_id", "left").select("account_id", "surviving_id", "group_accounts", F.coalesce(moved, F.lit(0)).alias("moved_rows"))


# Reference SQL (DuckDB, tables registered as views under their names).

MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH a AS (SELECT account_id, COALESCE(NULLIF(lower(trim(domain, ' ')), ''), ' ' || account_id) AS d FROM accounts),
s AS (SELECT account_id, MIN(account_id) OVER (PARTITION BY d) AS surviving_id, COUNT(*) OVER (PARTITION BY d) AS group_accounts FROM a),
r AS (SELECT account_id FROM contacts UNION ALL SELECT account_id FROM customers UNION ALL SELECT account_id FROM leads
      UNION ALL SELECT account_id FROM opportunities UNION ALL SELECT account_id FROM sales_activities)
SELECT s.*, CASE WHEN account_id = surviving_id THEN 0 ELSE (SELECT COUNT(*) FROM r WHERE r.account_id = s.account_id) END AS moved_rows FROM s
"""
