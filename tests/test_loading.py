"""Typed load, incremental refresh, CSV export round trip and lenient import, on inputs the tests damage."""

import os
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from revlens.operators import quality
from revlens.sources import export, extract, refresh, warehouse
from revlens.sources.tables import LOAD_ORDER, RAW_SCHEMAS, RAW_TABLES, read_table, table_path
from tests.conftest import data_dir


def _copy_tables(spark, src, dest, overrides=None, skip=()):
    for name in RAW_TABLES:
        if name in skip:
            continue
        df = (overrides or {}).get(name) or read_table(spark, src, name)
        df.write.mode("overwrite").parquet(table_path(dest, name))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_load_rejects_bad_rows_and_reruns_identically(spark, scratch):
    src = data_dir("sf0.001")
    raw = os.path.join(scratch, "raw")
    campaigns = read_table(spark, src, "campaigns")
    # Made-up damage for the test: an impossible date text, a repeated customer key, an orphan subscription.
    bad_campaign = campaigns.limit(1).withColumn("campaign_id", F.lit(999_999)).withColumn("start_date", F.lit("13/45/2024"))
    customers = read_table(spark, src, "customers")
    dup_customer = customers.limit(1).withColumn("status", F.lit("changed"))
    subs = read_table(spark, src, "subscriptions")
    orphan_sub = subs.limit(1).withColumn("subscription_id", F.lit(-1)).withColumn("customer_id", F.lit(-5))
    _copy_tables(spark, src, raw, {"campaigns": campaigns.unionByName(bad_campaign),
                                   "customers": customers.unionByName(dup_customer),
                                   "subscriptions": subs.unionByName(orphan_sub)})
    dest = os.path.join(scratch, "wh")
    report = {r.table_name: r for r in warehouse.load_warehouse(spark, raw, dest).collect()}
    assert report["campaigns"].rows_rejected == 1
    assert report["customers"].rows_rejected == 2
    assert report["subscriptions"].rows_rejected >= 1
    for r in report.values():
        assert r.rows_read >= r.rows_loaded + r.rows_rejected
    assert report["sales_activities"].rows_read - report["sales_activities"].rows_loaded > 0
    first = warehouse.current_snapshot(spark, dest)
    reasons = {r.reject_reason for r in read_table(spark, f"{first}/_quarantine", "customers").collect()}
    assert reasons == {"duplicate_key"}
    assert read_table(spark, first, "campaigns").schema["start_date"].dataType.simpleString() == "date"
    warehouse.load_warehouse(spark, raw, dest)
    second = warehouse.current_snapshot(spark, dest)
    assert second != first
    for name in ("campaigns", "customers", "subscriptions", "sales_activities"):
        assert _rows(read_table(spark, first, name)) == _rows(read_table(spark, second, name))


def test_refresh_equals_full_load_and_reapply_changes_nothing(spark, scratch):
    src = data_dir("sf0.001")
    parts = {name: read_table(spark, src, name).randomSplit([1.0, 1.0], 11) for name in RAW_TABLES}
    batches = [(f"b{i}", {name: pieces[i] for name, pieces in parts.items()}) for i in range(2)]
    dest = os.path.join(scratch, "inc")
    report = {r.table_name: r for r in refresh.incremental_refresh(spark, dest, batches).collect()}
    full = os.path.join(scratch, "full")
    warehouse.load_warehouse(spark, src, full)
    snapshot = warehouse.current_snapshot(spark, full)
    tables = refresh.current_tables(spark, dest)
    for name in LOAD_ORDER:
        assert _rows(tables[name]) == _rows(read_table(spark, snapshot, name)), name
        assert report[name].rows_total == tables[name].count()
    again = {r.table_name: tuple(r) for r in refresh.apply_batch(spark, dest, "b1", batches[1][1]).collect()}
    assert again == {k: tuple(v) for k, v in report.items()}
    assert spark.read.parquet(f"{dest}/_applied").count() == 2


def test_refresh_updates_and_quarantines_conflicts(spark, scratch):
    accounts = read_table(spark, data_dir("sf0.001"), "accounts")
    dest = os.path.join(scratch, "inc")
    refresh.apply_batch(spark, dest, "one", {"accounts": accounts})
    changed = accounts.limit(3).withColumn("lifecycle_stage", F.lit("renewed"))
    conflict = accounts.orderBy(F.desc("account_id")).limit(1)
    conflict_b = conflict.withColumn("segment", F.lit("other"))
    report = {r.table_name: r for r in refresh.apply_batch(
        spark, dest, "two", {"accounts": changed.unionByName(conflict).unionByName(conflict_b)}).collect()}
    assert (report["accounts"].rows_inserted, report["accounts"].rows_updated) == (0, 3)
    assert report["accounts"].rows_total == accounts.count()


def test_refresh_rewrites_only_buckets_with_changed_keys(spark, scratch):
    src, dest = data_dir("sf0.001"), os.path.join(scratch, "inc")
    accounts = read_table(spark, src, "accounts")
    refresh.apply_batch(spark, dest, "one", {"accounts": accounts, "marketing_spend": read_table(spark, src, "marketing_spend")})
    before = refresh.read_manifest(spark, dest)
    changed = accounts.orderBy("account_id").limit(1).withColumn("segment", F.lit("other"))
    refresh.apply_batch(spark, dest, "two", {"accounts": changed})
    after = refresh.read_manifest(spark, dest)
    assert after["marketing_spend"] == before["marketing_spend"]
    assert len(before["accounts"]) == refresh.BUCKETS
    assert sum(before["accounts"][b] != after["accounts"][b] for b in after["accounts"]) == 1
    assert _rows(refresh.current_tables(spark, dest)["accounts"].where("segment = 'other'")) == _rows(changed)


def test_refresh_writes_a_large_bucket_with_several_tasks_and_splits_none(spark, scratch, monkeypatch):
    accounts, dest = read_table(spark, data_dir("sf0.001"), "accounts"), os.path.join(scratch, "inc")
    monkeypatch.setattr(refresh, "ROWS_PER_TASK", 10)
    for batch in ("one", "two"):
        refresh.apply_batch(spark, dest, batch, {"accounts": accounts.withColumn("segment", F.lit(batch))}, buckets=2)
    tasks = 2 * (1 + 2 * accounts.count() // 20)
    files = [len([f for f in os.listdir(folder) if f.endswith(".parquet")]) for folder in refresh.read_manifest(spark, dest)["accounts"].values()]
    assert len(files) == 2 and min(files) > 1 and sum(files) <= tasks
    assert _rows(refresh.current_tables(spark, dest)["accounts"]) == _rows(accounts.withColumn("segment", F.lit("two")))


def test_refresh_keeps_the_buckets_of_an_older_warehouse(spark, scratch, monkeypatch):
    accounts, dest = read_table(spark, data_dir("sf0.001"), "accounts"), os.path.join(scratch, "inc")
    commit = refresh._commit
    with monkeypatch.context() as patch:  # as written before the log named the hash
        patch.setattr(refresh.F, "hash", refresh.F.xxhash64)
        patch.setattr(refresh, "_commit", lambda *args: commit(*args[:-1], None))
        refresh.apply_batch(spark, dest, "one", {"accounts": accounts})
    refresh.apply_batch(spark, dest, "two", {"accounts": accounts.limit(3)})
    assert _rows(refresh.current_tables(spark, dest)["accounts"]) == _rows(accounts)


def test_refresh_stopped_before_its_commit_is_run_again(spark, scratch, monkeypatch):
    accounts = read_table(spark, data_dir("sf0.001"), "accounts")
    dest = os.path.join(scratch, "inc")
    refresh.apply_batch(spark, dest, "one", {"accounts": accounts.where("account_id % 2 = 0")})
    half = _rows(refresh.current_tables(spark, dest)["accounts"])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh.apply_batch(spark, dest, "two", {"accounts": accounts.where("account_id % 2 = 1")})
    assert _rows(refresh.current_tables(spark, dest)["accounts"]) == half
    refresh.apply_batch(spark, dest, "two", {"accounts": accounts.where("account_id % 2 = 1")})
    assert _rows(refresh.current_tables(spark, dest)["accounts"]) == _rows(accounts)


def test_marts_round_trip_through_csv(spark, scratch):
    # Made-up text for the test: blanks, quotes, commas, line breaks, emoji, an empty string and a NULL.
    texts = ["  padded  ", 'say "hi", twice', "line\nbreak", "emoji \U0001F600", "", None, "x" * 5000]
    df = spark.createDataFrame(
        [(i, t, D("1.25") if i % 2 else None, date(2024, 1, i + 1), float(i) / 3) for i, t in enumerate(texts)],
        "id bigint, text string, amount decimal(12,2), day date, share double")
    out = export.export_marts(spark, {"sample": df}, os.path.join(scratch, "export")).first()
    assert (out.rows_written, out.rows_read_back) == (len(texts), len(texts))
    back = export.read_csv(spark, os.path.join(scratch, "export", "sample"), df.schema)
    assert _rows(back) == _rows(df)


def test_lenient_import_of_a_damaged_extract(spark, scratch):
    opps = read_table(spark, data_dir("sf0.001"), "opportunities")
    clean = os.path.join(scratch, "clean")
    export.write_csv(opps.select(*reversed(opps.columns), F.lit("x").alias("extra")), clean)
    assert _rows(extract.import_extract(spark, clean, RAW_SCHEMAS["opportunities"])) == _rows(opps)
    path = os.path.join(scratch, "damaged.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up damaged rows for the test.
        f.write("status,opportunity_id,amount,created_at,pipeline_stage,loss_reason\n")
        f.write("won,12.0,100.5,2024-02-03,3.0, Price \n")
        f.write("lost,12.5,abc,2/3/2024,x,\n")
        f.write(",oops,,2024-13-01,,\"\"\n")
    rows = extract.import_extract(spark, path, RAW_SCHEMAS["opportunities"]).collect()
    assert [r.opportunity_id for r in rows] == [12, None, None]
    assert [r.amount for r in rows] == [D("100.50"), None, None]
    assert [r.created_at for r in rows] == [date(2024, 2, 3), date(2024, 2, 3), None]
    assert [r.pipeline_stage for r in rows] == [3, None, None]
    assert [r.loss_reason for r in rows] == [" Price ", None, ""]
    assert rows[0].account_id is None and rows[0].current_stage is None


def test_integrity_report_catches_damage(spark, scratch):
    src = data_dir("sf0.001")
    folder = os.path.join(scratch, "raw")
    customers = read_table(spark, src, "customers")
    _copy_tables(spark, src, folder, {"customers": customers.limit(3)}, skip=("nps_scores",))
    from revlens.plans.quality import integrity_report
    report = {(r.check_type, r.target): r.status for r in integrity_report(spark, folder).collect()}
    assert report[("presence", "nps_scores")] == "MISSING"
    assert report[("row_band", "nps_scores")] == "TABLE MISSING"
    assert report[("foreign_key", "nps_scores.customer_id->customers")] == "TABLE MISSING"
    assert report[("foreign_key", "subscriptions.customer_id->customers")] == "ORPHANS"
    with pytest.raises(quality.IntegrityError):
        quality.enforce_integrity(integrity_report(spark, folder))


def test_row_checksum_sees_changed_and_moved_rows(spark):
    a = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k int, v string")
    assert export.compare_round_trip(a, a.orderBy(F.desc("k")))[2]
    assert not export.compare_round_trip(a, spark.createDataFrame([(1, "x"), (2, None), (2, "")], "k int, v string"))[2]
    assert not export.compare_round_trip(a, spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string"))[2]


def test_strict_csv_load_round_trips_and_fails_on_bad_values(spark, scratch):
    subs = read_table(spark, data_dir("sf0.001"), "subscriptions")
    good = os.path.join(scratch, "subscriptions.csv")
    export.write_csv(subs, good)
    assert _rows(extract.load_csv(spark, good, RAW_SCHEMAS["subscriptions"])) == _rows(subs)
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w", encoding="utf-8") as f:
        # Made-up damaged row for the test: text where a number belongs.
        f.write("subscription_id,customer_id,plan,start_date,end_date,monthly_value\n1,2,Growth,2024-01-01,,abc\n")
    with pytest.raises(Exception):
        extract.load_csv(spark, bad, RAW_SCHEMAS["subscriptions"]).collect()


def test_load_warehouse_from_csv_sources(spark, scratch):
    src = data_dir("sf0.001")
    raw = os.path.join(scratch, "csv")
    for name in RAW_TABLES:
        export.write_csv(read_table(spark, src, name), os.path.join(raw, f"{name}.csv"))
    from_csv = {r.table_name: tuple(r) for r in
                warehouse.load_warehouse(spark, raw, os.path.join(scratch, "a"), source_format="csv").collect()}
    from_parquet = {r.table_name: tuple(r) for r in
                    warehouse.load_warehouse(spark, src, os.path.join(scratch, "b")).collect()}
    assert from_csv == from_parquet


def test_dedupe_by_subset_keeps_lowest_id(spark):
    rows = [(5, 1, None, None, "call", None, None, None, None, None),
            (3, 1, None, None, "call", None, None, None, None, None),
            (4, 2, None, None, "call", None, None, None, None, None)]
    acts = spark.createDataFrame(rows, RAW_SCHEMAS["sales_activities"])
    got = quality.dedupe_activities(acts, ["opportunity_id", "type"])
    assert sorted(r.activity_id for r in got.collect()) == [3, 4]
    assert got.columns == acts.columns


def test_integrity_gate_passes_clean_tables(spark, scratch):
    from revlens.plans.quality import integrity_report
    folder = os.path.join(scratch, "clean")
    src = data_dir("sf0.001")
    loaded = os.path.join(scratch, "wh")
    warehouse.load_warehouse(spark, src, loaded)
    snapshot = warehouse.current_snapshot(spark, loaded)
    for name in RAW_TABLES:
        table = read_table(spark, snapshot, name)
        if name == "campaigns":
            table = table.withColumn("start_date", F.col("start_date").cast("string")).withColumn(
                "end_date", F.col("end_date").cast("string"))
        table.write.mode("overwrite").parquet(table_path(folder, name))
    # made up for the test: a seller and a contact for every id that deals and activities name
    deals, touches = (read_table(spark, folder, name) for name in ("opportunities", "sales_activities"))
    sellers = deals.select("sales_rep_id").union(touches.select("rep_id")).distinct().toDF("rep_id")
    sellers.where("rep_id is not null").write.parquet(table_path(folder, "sales_reps"))
    people = deals.select("contact_id").distinct().where("contact_id is not null")
    people.withColumn("account_id", F.lit(None).cast("long")).write.parquet(table_path(folder, "contacts"))
    report = integrity_report(spark, folder, enforce=True)
    assert {r.status for r in report.collect()} == {"OK"}
