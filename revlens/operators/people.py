"""Sellers and contacts: accounts of leads found by e-mail, faulty links between people and companies, results per seller."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.dates import in_year, lit_date
from revlens.functions.money import ratio
from revlens.operators.sales import SALES_OPPORTUNITIES_SQL, distinct_rows


def normal_email(column: str) -> Column:
    """An e-mail address without outer spaces and in lower case; NULL if nothing is left."""
    text = F.lower(F.trim(column))
    return F.when(text != "", text)


def lead_account_matching(leads: DataFrame, contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each lead's account: its own, or else the one account of all known contacts with the lead's e-mail.

    match is 'given', 'contact', 'ambiguous' (contacts name several accounts, so none is taken) or 'none'. Contacts are reduced
    to one row per address first. Addresses that over a thousandth of the leads share are fewer than a thousand: they are
    broadcast, and their leads, like those that need no match, are spread over all tasks instead of meeting in one.
    """
    address = F.when(F.col("account_id").isNull(), normal_email("email"))
    known = (contacts.join(accounts.select("account_id"), "account_id", "left_semi")
             .select(normal_email("email").alias("_email"), F.col("account_id").alias("_account")).where("_email is not null")
             .groupBy("_email").agg(F.count_distinct("_account").alias("_accounts"), F.min("_account").alias("_account")))
    asked = leads.select("lead_id", "account_id", address.alias("_address"))
    counts = asked.where("_address is not null").groupBy(F.col("_address").alias("_email")).agg(F.count("*").alias("_n"))
    common = counts.crossJoin(F.broadcast(leads.agg(F.count("*").alias("_leads")))).where("_n * 1000 > _leads").select("_email")  # one row
    common = common.join(known, "_email", "left").select(F.col("_email").alias("_address"), F.col("_accounts").alias("_common_accounts"),
                                                         F.col("_account").alias("_common_account"), F.lit(True).alias("_is_common"))
    rows = asked.join(F.broadcast(common), "_address", "left")
    nowhere = F.concat(F.lit(" "), F.xxhash64("lead_id").cast("string"))  # no address begins with a space
    rows = rows.withColumn("_email", F.coalesce(F.when(F.col("_is_common").isNull(), F.col("_address")), nowhere)).join(known, "_email", "left")
    found = F.coalesce("_common_accounts", "_accounts", F.lit(0))
    given = F.col("account_id").isNotNull()
    return rows.select(
        "lead_id", F.coalesce("account_id", F.when(found == 1, F.coalesce("_common_account", "_account"))).alias("account_id"),
        F.when(given, "given").when(found == 1, "contact").when(found > 1, "ambiguous").otherwise("none").alias("match"),
        F.when(~given, found).alias("candidate_accounts"))


def _links(df: DataFrame, table: str, row_id: str, column: str, live: Column | None = None) -> DataFrame:
    """The links in one column; live: the row needs an active seller."""
    return df.where(F.col(column).isNotNull()).select(
        F.lit(table).alias("source_table"), F.col(row_id).alias("row_id"), F.lit(column).alias("column_name"), F.col(column).alias("linked_id"),
        F.coalesce(live if live is not None else F.lit(False), F.lit(False)).alias("_live"))


def people_link_audit(accounts: DataFrame, contacts: DataFrame, reps: DataFrame, opps: DataFrame, activities: DataFrame) -> DataFrame:
    """Every link to a missing, wrong or departed person or company, one row each, for repair.

    'unknown': the linked row doesn't exist. 'other_account': the deal's contact belongs to another account. 'inactive': the
    seller of an account or an open deal has left. All links to sellers are checked in one join. A NULL link is no fault.
    """
    to_sellers = (_links(accounts, "accounts", "account_id", "owner_id", F.lit(True))
                  .unionByName(_links(opps, "opportunities", "opportunity_id", "sales_rep_id", F.col("status") == "open"))
                  .unionByName(_links(activities, "sales_activities", "activity_id", "rep_id")))
    sellers = reps.select(F.col("rep_id").alias("linked_id"), F.col("is_active").alias("_active"), F.lit(True).alias("_known"))
    sellers = to_sellers.join(sellers, "linked_id", "left").withColumn(
        "problem", F.when(F.col("_known").isNull(), "unknown").when(F.col("_live") & ~F.col("_active"), "inactive"))
    people = contacts.select(F.col("contact_id").alias("linked_id"), F.col("account_id").alias("_of"), F.lit(True).alias("_known"))
    deals = opps.where(F.col("contact_id").isNotNull()).select(
        F.lit("opportunities").alias("source_table"), F.col("opportunity_id").alias("row_id"), F.lit("contact_id").alias("column_name"),
        F.col("contact_id").alias("linked_id"), F.col("account_id").alias("_account"))
    deals = deals.join(people, "linked_id", "left").withColumn(
        "problem", F.when(F.col("_known").isNull(), "unknown").when(F.col("_of") != F.col("_account"), "other_account"))
    homeless = (_links(contacts, "contacts", "contact_id", "account_id")
                .join(accounts.select(F.col("account_id").alias("linked_id")), "linked_id", "left_anti").withColumn("problem", F.lit("unknown")))
    columns = ("source_table", "row_id", "column_name", "linked_id", "problem")
    faults = sellers.select(*columns).unionByName(deals.select(*columns)).unionByName(homeless.select(*columns))
    return faults.where("problem is not null").distinct()  # copies of an activity are one fault


def seller_scorecard(reps: DataFrame, deals: DataFrame, activities: DataFrame, year: int = config.YEAR,
                     as_of: date = config.AS_OF, fresh_days: int = config.FRESH_DAYS) -> DataFrame:
    """A year's results per seller id that any table names, NULL and unknown ones included, so that all rows add up to the
    company's figures. Each table is reduced to a row per seller, and the few rows meet in one aggregate without joins."""
    closed, is_open = in_year(F.col("actual_close"), year), F.col("status") == "open"
    fresh = is_open & (F.col("created_at") >= F.date_sub(lit_date(as_of), fresh_days))
    won = closed & (F.col("status") == "won")
    results = deals.groupBy(F.col("sales_rep_id").alias("rep_id")).agg(
        F.count_if(won).alias("won"), F.count_if(closed & (F.col("status") == "lost")).alias("lost"),
        *[F.sum(F.when(which, F.col("amount_usd"))).cast("decimal(22,2)").alias(name)
          for name, which in (("bookings", won), ("open_amount", is_open), ("fresh_open_amount", fresh))])
    touches = (distinct_rows(activities, "rep_id", "timestamp").groupBy("rep_id")
               .agg(F.count_if(in_year(F.col("timestamp"), year)).alias("touches")))
    people = reps.select("rep_id", F.struct(F.col("name").alias("rep_name"), F.col("region").alias("rep_region"), "is_active").alias("_rep"))
    rows = results.unionByName(touches, allowMissingColumns=True).unionByName(people, allowMissingColumns=True)
    total = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("won", "lost", "touches")}
    return (rows.groupBy("rep_id").agg(F.max("_rep").alias("_rep"), *total.values(), *[
                F.sum(c).cast("decimal(22,2)").alias(c) for c in ("bookings", "open_amount", "fresh_open_amount")])
            .select("rep_id", "_rep.*", "won", "lost", ratio(F.col("won"), F.col("won") + F.col("lost")).alias("win_rate"),
                    "bookings", "open_amount", "fresh_open_amount", "touches"))


# Reference SQL (DuckDB, tables registered as views under their names) at the default parameters.

LEAD_ACCOUNT_MATCHING_SQL = """
WITH k AS (SELECT lower(trim(email, ' ')) AS email, COUNT(DISTINCT account_id) AS n, MIN(account_id) AS account_id FROM contacts
           WHERE account_id IN (SELECT account_id FROM accounts) AND trim(email, ' ') <> '' GROUP BY 1)
SELECT l.lead_id, CASE WHEN l.account_id IS NOT NULL THEN l.account_id WHEN k.n = 1 THEN k.account_id END AS account_id,
       CASE WHEN l.account_id IS NOT NULL THEN 'given' WHEN k.n = 1 THEN 'contact' WHEN k.n > 1 THEN 'ambiguous' ELSE 'none' END AS match,
       CASE WHEN l.account_id IS NULL THEN COALESCE(k.n, 0) END AS candidate_accounts
FROM leads l LEFT JOIN k ON k.email = lower(trim(l.email, ' '))
"""

PEOPLE_LINK_AUDIT_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'contacts' AS source_table, contact_id AS row_id, 'account_id' AS column_name, account_id AS linked_id, 'unknown' AS problem
  FROM contacts c WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id)
  UNION ALL
  SELECT 'opportunities', opportunity_id, 'contact_id', o.contact_id, CASE WHEN c.contact_id IS NULL THEN 'unknown' ELSE 'other_account' END
  FROM opportunities o LEFT JOIN contacts c ON c.contact_id = o.contact_id
  WHERE o.contact_id IS NOT NULL AND (c.contact_id IS NULL OR c.account_id <> o.account_id)
  UNION ALL
  SELECT l.source_table, l.row_id, l.column_name, l.linked_id, CASE WHEN r.rep_id IS NULL THEN 'unknown' ELSE 'inactive' END
  FROM (SELECT 'accounts' AS source_table, account_id AS row_id, 'owner_id' AS column_name, owner_id AS linked_id, TRUE AS live FROM accounts
        UNION ALL SELECT 'opportunities', opportunity_id, 'sales_rep_id', sales_rep_id, status = 'open' FROM opportunities
        UNION ALL SELECT 'sales_activities', activity_id, 'rep_id', rep_id, FALSE FROM sales_activities) l
  LEFT JOIN sales_reps r ON r.rep_id = l.linked_id
  WHERE l.linked_id IS NOT NULL AND (r.rep_id IS NULL OR (l.live AND NOT r.is_active)))
"""

SELLER_SCORECARD_SQL = f"""
WITH p AS ({SALES_OPPORTUNITIES_SQL}), a AS (SELECT DISTINCT * FROM sales_activities),
ids AS (SELECT rep_id FROM sales_reps UNION SELECT sales_rep_id FROM p UNION SELECT rep_id FROM a),
d AS (SELECT sales_rep_id, COUNT(*) FILTER (WHERE status = 'won' AND year(actual_close) = 2024) AS won,
             COUNT(*) FILTER (WHERE status = 'lost' AND year(actual_close) = 2024) AS lost,
             SUM(amount_usd) FILTER (WHERE status = 'won' AND year(actual_close) = 2024) AS bookings,
             SUM(amount_usd) FILTER (WHERE status = 'open') AS open_amount,
             SUM(amount_usd) FILTER (WHERE status = 'open' AND created_at >= DATE '2024-07-04') AS fresh FROM p GROUP BY 1),
t AS (SELECT rep_id, COUNT(*) FILTER (WHERE year(timestamp) = 2024) AS touches FROM a GROUP BY 1)
SELECT ids.rep_id, r.name AS rep_name, r.region AS rep_region, r.is_active, COALESCE(won, 0) AS won, COALESCE(lost, 0) AS lost,
       CAST(won AS DOUBLE) / NULLIF(won + lost, 0) AS win_rate, CAST(bookings AS DECIMAL(22,2)) AS bookings,
       CAST(open_amount AS DECIMAL(22,2)) AS open_amount, CAST(fresh AS DECIMAL(22,2)) AS fresh_open_amount, COALESCE(touches, 0) AS touches
FROM ids LEFT JOIN (SELECT DISTINCT rep_id, name, region, is_active FROM sales_reps) r ON r.rep_id = ids.rep_id
LEFT JOIN d ON d.sales_rep_id IS NOT DISTINCT FROM ids.rep_id LEFT JOIN t ON t.rep_id IS NOT DISTINCT FROM ids.rep_id
"""
