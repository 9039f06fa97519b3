"""Accounts on their way to a paid subscription, and accounts entered more than once."""

from datetime import date

from revlens.operators import journey
from revlens.plans import people
from revlens.sources import account_merge
from revlens.sources.tables import Warehouse, read_table
from tests.compare import normalized
from tests.conftest import data_dir

D = date.fromisoformat


def test_each_stage_counts_from_the_one_before(spark):
    def frame(rows, schema):
        return spark.createDataFrame([tuple(D(x) if isinstance(x, str) and x[:2] == "20" else x for x in r) for r in rows], schema)

    leads = frame([("a", 1, "2024-01-05", 7), ("b", 1, "2024-01-05", 8), ("c", 1, None, 8), ("d", 2, "2024-02-01", 7), ("e", 3, "2024-01-01", None), ("f", 99, "2024-01-01", 7),
                   ("g", None, "2024-01-01", 7), ("h", 4, "2024-03-01", 7)], "lead_id string, account_id long, created_at date, campaign_id long")
    accounts = frame([(1,), (2,), (3,), (4,), (5,)], "account_id long")
    campaigns = frame([(7, "web"), (8, "fair")], "campaign_id long, source string")
    opps = frame([(1, "lost", "2024-01-01", "2024-01-02"), (1, "lost", "2024-01-10", "2024-01-11"), (1, "won", "2024-01-01", "2024-01-20"), (2, "Won", "2024-02-01", "2024-02-09"),
                  (4, "open", "2024-02-28", None), (None, "won", "2024-02-28", "2024-02-28")], "account_id long, status string, created_at date, actual_close date")
    customers = frame([(10, 1), (11, 1), (12, None)], "customer_id long, account_id long")
    subs = frame([(10, "2024-01-19"), (11, "2024-01-23"), (11, None), (12, "2024-01-20")], "customer_id long, start_date date")
    got = {r[0]: tuple(r)[1:] for r in journey.lead_to_cash(leads, accounts, campaigns, opps, customers, subs).collect()}
    assert got == {"web": (3, 2, 1, 1, 2.5, 10.0, 3.0), None: (1, 0, 0, 0, None, None, None)}


def test_an_account_takes_missing_values_from_its_copies(spark):
    # made-up accounts; a third of them share one domain
    rows = [(1, " X.example", None, None), (2, "x.example ", "two", None), (3, "X.EXAMPLE", "three", "eu"), (4, None, "four", None), (5, " ", None, "us"), (6, None, None, None)]
    rows += [(100 + i, "big.example" if i % 3 == 0 else f"d{i}.example", f"n{i}", None) for i in range(3000)]
    accounts = spark.createDataFrame(rows, "account_id long, domain string, account_name string, region string")
    survivors = account_merge.surviving_accounts(accounts)
    found = {r[0]: (r[1], r[2]) for r in survivors.collect()}
    assert len(found) == len(rows) and [found[i] for i in range(1, 7)] == [(1, 3), (1, 3), (1, 3), (4, 1), (5, 1), (6, 1)]
    assert all(found[100 + i] == ((100, 1000) if i % 3 == 0 else (100 + i, 1)) for i in range(3000))
    merged = {r["account_id"]: r for r in account_merge.merged_accounts(accounts, survivors).collect()}
    assert len(merged) == 4 + 2001 and tuple(merged[1]) == (1, " X.example", "two", "eu")


def test_merging_keeps_every_row_and_does_nothing_twice(spark, scratch):
    source = Warehouse(spark, data_dir("odd"))
    report = people.merge_duplicate_accounts(spark, data_dir("odd"), scratch + "/once").collect()
    to = {r["account_id"]: r["surviving_id"] for r in report}
    assert sum(r["moved_rows"] for r in report) == sum(
        to.get(r[0], r[0]) != r[0] for name in account_merge.MOVED for r in source.table(name).select("account_id").collect())
    again = people.merge_duplicate_accounts(spark, scratch + "/once", scratch + "/twice").collect()
    assert all(r["account_id"] == r["surviving_id"] and r["group_accounts"] == 1 and r["moved_rows"] == 0 for r in again)
    assert len(again) == len(set(to.values()))
    for name in ("accounts", *account_merge.MOVED):
        once, twice = (read_table(spark, f"{scratch}/{run}", name) for run in ("once", "twice"))
        assert once.columns == source.table(name).columns and normalized(once.collect()) == normalized(twice.collect())
        if name != "accounts":
            at = once.columns.index("account_id")
            moved = [(*r[:at], to.get(r[at], r[at]), *r[at + 1:]) for r in map(tuple, source.table(name).collect())]
            assert normalized(moved) == normalized(once.collect())
