"""Pipelines: loads happen once, restarts resume, ordered runs equal the set-based replay."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from lakegate.functions.time import slot_calendar
from lakegate.jobs import claims as claims_jobs
from lakegate.plans import claims as plan
from lakegate.plans.cdc import replay, run_slice, run_slices, slot_outcomes
from lakegate.operators.claims import typed_projection
from lakegate.operators.merge import upsert
from lakegate.plans.store import Fs, VersionedStore
from lakegate.sources.tables import load_feed, read_table
from lakegate.plans.inventory import complete_dates, lake_listing
from lakegate.specs import BRONZE_COLUMNS
from tests.conftest import data_dir, normalise

BRONZE = ", ".join(f"{c} {'date' if c == 'run_date' else 'string'}" for c in BRONZE_COLUMNS)
LISTING = "object_key string, layer string, source_system string, run_date date, file_name string, size_bytes bigint, modified_at timestamp_ntz"


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _claim(cid, amount, file, day=dt.date(2025, 6, 1), service="2025-05-30", loaded="2025-06-01 01:00:00", status="paid "):
    return (cid, "M1", "P1", service, amount, "D", "X", status, loaded, None, "S", day, file)


def _claims_folder(spark, bronze_rows, listed_files):
    """A table folder with made-up bronze rows and a listing naming their files."""
    root = _scratch()
    spark.createDataFrame(bronze_rows, BRONZE).write.parquet(f"{root}/claim_records.parquet")
    at = dt.datetime(2025, 6, 2)
    listing = [(f"bronze/{d}/{f}", "bronze", "S", d, f, 1, at) for d, f in listed_files]
    spark.createDataFrame(listing, LISTING).write.parquet(f"{root}/lake_objects.parquet")
    return root


def test_bad_file_is_skipped_whole_and_a_second_load_adds_nothing(spark):
    d = dt.date(2025, 6, 1)
    rows = [_claim("C1", "10.00", "good"), _claim("C2", "20.00", "good"), _claim("C2", "20.00", "good"),
            _claim("C3", "30.00", "bad"), _claim("C4", "$1.00", "bad"), _claim("C5", "5", "nulls", service=None, loaded=None)]
    root = _claims_folder(spark, rows, [(d, "good"), (d, "bad"), (d, "nulls"), (d, "_SUCCESS"), (d, "empty.parquet")])
    lake = plan.ClaimsLake(_scratch())
    bronze, listing = read_table(spark, root, "claim_records"), read_table(spark, root, "lake_objects")
    first = {r["file_name"]: r["status"] for r in plan.load_files(spark, lake, bronze, listing, d).collect()}
    assert first == {"good": "loaded", "bad": "skipped", "nulls": "loaded", "empty.parquet": "empty"}
    second = {r["file_name"]: r["status"] for r in plan.load_files(spark, lake, bronze, listing, d).collect()}
    assert second["good"] == "already loaded" and second["bad"] == "skipped"
    fact = plan.fact_table(spark, lake)
    assert fact.count() == 4
    assert fact.where(F.col("claim_status") == "paid").count() == 4
    assert os.path.exists(f"{root}/claim_records.parquet")


def test_daily_run_halts_on_row_loss_and_skips_without_data(spark):
    d1, d2, d3 = dt.date(2025, 6, 1), dt.date(2025, 6, 2), dt.date(2025, 6, 3)
    rows = [_claim(f"A{i}", "1.00", "f", d1) for i in range(20)]
    rows += [_claim(f"B{i}", "1.00" if i < 18 else None, "f", d2) for i in range(20)]
    root = _claims_folder(spark, rows, [(d1, "f"), (d2, "f"), (d3, "_SUCCESS")])
    report = {r["run_date"]: r for r in claims_jobs.claims_run_report(spark, root, d1, 3).collect()}
    assert report[d1]["status"] == "succeeded" and report[d1]["rows_loaded"] == 20
    assert report[d2]["status"] == "halted" and report[d2]["rows_loaded"] == 0
    assert report[d3]["status"] == "skipped" and report[d3]["silver_rows"] == 0
    metrics = {r["partition_date"]: tuple(r)[1:] for r in claims_jobs.load_validation(spark, root, d1, 3).collect()}
    assert metrics[d3] == (0, 0, None, 0)
    assert metrics[d1] == (20, 1, 20.0, 0)


def test_rows_without_a_file_name_load_as_one_group_and_match_the_report(spark):
    d = dt.date(2025, 6, 1)
    rows = [_claim(f"F{i}", "1.00", "f") for i in range(50)]
    rows += [_claim("N1", "2.00", None), _claim("N2", "3.00", None), _claim("E1", None, "no_amount")]
    root = _claims_folder(spark, rows, [(d, "f"), (d, "no_amount")])
    report = claims_jobs.claims_run_report(spark, root, d, 1).collect()[0]
    assert (report["status"], report["silver_rows"], report["gold_rows"]) == ("succeeded", 53, 52)
    assert (report["files_loaded"], report["files_skipped"], report["rows_loaded"]) == (2, 0, 52)
    fact = claims_jobs.fact_rows(spark, root, d, 1)
    assert fact.count() == 52
    assert fact.where(F.col("claim_id").isin("N1", "N2")).count() == 2


def test_backfill_restart_loads_each_date_once(spark):
    root = data_dir("sf0.001")
    lake = plan.ClaimsLake(_scratch())
    bronze, listing = read_table(spark, root, "claim_records"), read_table(spark, root, "lake_objects")
    first = dt.date(2025, 6, 1)
    plan.backfill(spark, lake, bronze, listing, first, 4, dates_per_run=2)
    after = plan.backfill(spark, lake, bronze, listing, first, 8, dates_per_run=3)
    expected = claims_jobs.fact_rows(spark, root, first, 8)
    assert normalise(after.collect()) == normalise(expected.collect())
    reports = spark.read.parquet(lake.path("run_reports"))
    assert reports.count() == 8 and reports.select("run_date").distinct().count() == 8


def test_bronze_ingest_marks_each_partition_after_writing(spark):
    root = data_dir("sf0.001")
    lake = plan.ClaimsLake(_scratch())
    source = read_table(spark, root, "claim_records")
    d = source.agg(F.min("run_date")).first()[0]
    assert plan.ingest_bronze(spark, lake, source, d) == "succeeded"
    fs = Fs(spark)
    parts = [p for p in fs.list(lake.path("bronze")) if p.startswith("system=")]
    assert parts and all(fs.exists(f"{lake.path('bronze')}/{p}/run_date={d}/_SUCCESS") for p in parts)
    assert plan.bronze_partition(spark, lake, d).count() == source.where(F.col("run_date") == d).count()
    assert plan.ingest_bronze(spark, lake, source, dt.date(1999, 1, 1)) == "skipped"
    assert not fs.exists(f"{lake.path('bronze')}/system={parts[0].split('=')[1]}/run_date=1999-01-01")


def test_ordered_slices_equal_the_set_based_replay_and_resume(spark):
    root = data_dir("sf0.001")
    feed = load_feed(spark, root)
    slots = slot_calendar(spark, "2025-06-01", 2)
    pairs = [(r["run_date"], r["run_hour"]) for r in slots.collect()]
    store = VersionedStore(spark, _scratch())
    store.initialise(feed.production_paths)
    run_slices(spark, feed, store, pairs[:5])
    results = run_slices(spark, feed, store, pairs)
    final, outcomes = replay(feed, slots)
    expected = {(r["run_date"].isoformat(), r["run_hour"]): (r["status"], r["first_failure"]) for r in outcomes.collect()}
    assert {(r["run_date"], r["run_hour"]): (r["status"], r["first_failure"]) for r in results} == expected
    for name in final:
        assert normalise(store.read(name).collect()) == normalise(final[name].collect())


def test_rerunning_a_published_slice_adds_nothing(spark):
    root = data_dir("sf0.001")
    feed = load_feed(spark, root)
    outcomes = slot_outcomes(feed, slot_calendar(spark, "2025-06-01", 60))
    ok = outcomes.where(F.col("status") == "succeeded").orderBy("run_date", "run_hour").first()
    store = VersionedStore(spark, _scratch())
    store.initialise(feed.production_paths)
    first = run_slice(spark, feed, store, ok["run_date"], ok["run_hour"])
    again = run_slice(spark, feed, store, ok["run_date"], ok["run_hour"])
    assert first.status == "succeeded" and again.already_published
    assert again.production_rows == first.production_rows


def test_failed_gate_changes_no_table(spark):
    root = data_dir("sf0.001")
    feed = load_feed(spark, root)
    outcomes = slot_outcomes(feed, slot_calendar(spark, "2025-06-01", 60))
    bad = outcomes.where((F.col("status") == "failed") & (F.col("first_failure") != "health")).first()
    store = VersionedStore(spark, _scratch())
    store.initialise(feed.production_paths)
    before = {name: store.folder(name) for name in feed.production_paths}
    result = run_slice(spark, feed, store, bad["run_date"], bad["run_hour"])
    assert result.status == "failed" and result.first_failure == bad["first_failure"]
    assert {name: store.folder(name) for name in before} == before
    assert len(result.gate) == 9
    name = f"{result.run_date.isoformat()}_{result.run_hour:02d}.json"
    report = json.loads(store.fs.read_text(f"{store.root}/_reports/{name}"))
    assert report["status"] == "failed" and report["first_failure"] == bad["first_failure"]
    assert len(report["gate"]) == 9


def test_store_upserts_read_like_sequential_upserts(spark):
    # Made-up rows: key k, value v; a null key and a key repeated in the base.
    schema = "k string, v int"
    root = _scratch()
    base = [("a", 1), ("b", 2), ("b", 3), (None, 4), *((f"k{i}", i) for i in range(60))]
    spark.createDataFrame(base, schema).write.parquet(f"{root}/base")
    batches = [[("b", 10), ("c", 11)], [("a", 20), (None, 21)], [("c", 30)], [("d", 40), ("b", 41)], [], [(None, 50)]]
    store = VersionedStore(spark, f"{root}/store")
    store.initialise({"t": f"{root}/base"})
    expected = spark.read.parquet(f"{root}/base")
    for i, rows in enumerate(batches):
        staged = spark.createDataFrame(rows, schema)
        store.publish_upserts({"t": staged}, {"t": ["k"]}, f"n{i}")
        expected = upsert(expected, staged, ["k"])
        assert store.read("t").columns == ["k", "v"]
        assert normalise(store.read("t").collect()) == normalise(expected.collect())
        assert store.rows("t") == expected.count()
    assert store.published_batch("n3")["version"] == 4 and store.published_batch("n9") is None


def test_a_load_that_died_before_publishing_loses_and_repeats_nothing(spark):
    d = dt.date(2025, 6, 1)
    rows = [_claim(f"C{i}", "1.00", "f") for i in range(100)]
    root = _claims_folder(spark, rows, [(d, "f")])
    bronze, listing = read_table(spark, root, "claim_records"), read_table(spark, root, "lake_objects")
    for load in (lambda lake: plan.load_files(spark, lake, bronze, listing, d), lambda lake: plan.backfill(spark, lake, bronze, listing, d, 1)):
        lake = plan.ClaimsLake(_scratch())
        # 40 of the file's rows are written, but the load never gets its marker.
        part = typed_projection(bronze.limit(40).withColumn("source_file", F.col("file_name")), carry=plan.LEDGER)
        part.write.partitionBy("partition_date").parquet(f"{lake.path('fact')}/rows/load=broken")
        load(lake)
        load(lake)
        fact = plan.fact_table(spark, lake)
        assert fact.count() == 100 and fact.select("claim_id").distinct().count() == 100


def test_daily_run_returns_nothing_for_skipped_and_halted_dates_and_backfill_goes_on(spark):
    d1, d2, d3 = (dt.date(2025, 6, i) for i in (1, 2, 3))
    rows = [_claim(f"B{i}", "1.00" if i < 18 else None, "f", d1) for i in range(20)]
    rows += [_claim(f"A{i}", "1.00", "f", d3) for i in range(20)]
    root = _claims_folder(spark, rows, [(d1, "f"), (d2, "_SUCCESS"), (d3, "f")])
    assert claims_jobs.claims_daily_run(spark, root, d1).count() == 0
    assert claims_jobs.claims_daily_run(spark, root, d2).count() == 0
    assert claims_jobs.fact_load(spark, root, d2).count() == 0
    assert claims_jobs.bronze_to_silver(spark, root, d2).count() == 0
    assert claims_jobs.skipped_file_quarantine(spark, root, d2).count() == 0
    loaded = claims_jobs.claims_backfill(spark, root, d1, 3, dates_per_run=1)
    assert normalise(loaded.collect()) == normalise(claims_jobs.fact_rows(spark, root, d1, 3).collect())


def test_one_call_takes_a_date_from_its_source_to_the_fact_table(spark):
    d = dt.date(2025, 6, 1)
    row = dict(zip(BRONZE_COLUMNS, _claim("C1", "1.00", "f"), strict=True))
    source = [tuple((row | {"source_system": s, "claim_id": c}).values()) for s, c in (("007", "C1"), ("B", "C2"))]
    lake = plan.ClaimsLake(_scratch())
    first = plan.ingest_and_run(spark, lake, spark.createDataFrame(source, BRONZE), d, ["claim_id"]).first()
    assert (first["status"], first["rows_loaded"]) == ("succeeded", 2)
    assert {r["source_system"] for r in plan.bronze_partition(spark, lake, d).collect()} == {"007", "B"}
    # The second extract no longer has source system B.
    assert plan.ingest_bronze(spark, lake, spark.createDataFrame(source[:1], BRONZE), d) == "succeeded"
    assert [r["source_system"] for r in plan.bronze_partition(spark, lake, d).collect()] == ["007"]
    missing = spark.createDataFrame([(None, *source[0][1:])], BRONZE)
    assert plan.ingest_bronze(spark, lake, missing, d, ["claim_id"]) == "failed"


def test_each_step_from_source_to_fact_is_reported(spark):
    days = [dt.date(2025, 6, i) for i in (1, 2, 3, 4)]
    rows = [_claim(f"C{i}", None if i == 0 else "5.00", "half", days[0]) for i in range(10)]
    rows += [_claim(None if i == 0 else f"C{i}", "5.00", "no-id", days[1]) for i in range(10)]
    rows += [_claim(f"C{i}", "5.00", "good", days[3]) for i in range(3)] + [_claim("C9", "x", "bad", days[3])]
    lake, source = plan.ClaimsLake(_scratch()), spark.createDataFrame(rows, BRONZE)
    want = [
        ("succeeded", 10), ("succeeded", 10), ("succeeded", 10), ("halted", 9), ("not_run", 0),
        ("succeeded", 10), ("failed", 10), ("not_run", 0), ("not_run", 0), ("not_run", 0),
        ("skipped", 0), ("not_run", 0), ("not_run", 0), ("not_run", 0), ("not_run", 0),
        ("succeeded", 4), ("succeeded", 4), ("succeeded", 4), ("succeeded", 4), ("succeeded", 3),
    ]
    for _ in range(2):
        steps = plan.source_to_fact(spark, lake, source, days).collect()
        assert [(r["status"], r["rows"]) for r in steps] == want
        assert [r["total_claim_amount"] for r in steps if r["total_claim_amount"] is not None] == [15.0]
        assert plan.fact_table(spark, lake).count() == 3
    assert complete_dates(lake_listing(spark, lake.root, days)) == [days[0], days[3]]


def test_file_ledger_tells_first_loads_from_repeats(spark):
    d = dt.date(2025, 6, 1)
    rows = [_claim(f"C{i}", "1.00", "good") for i in range(30)] + [_claim("C90", "$1", "bad"), _claim("C91", None, "none")]
    root = _claims_folder(spark, rows, [(d, "good"), (d, "bad"), (d, "unread"), (d, "_SUCCESS"), (d, "left.tmp")])
    bronze, listing = read_table(spark, root, "claim_records"), read_table(spark, root, "lake_objects")
    lake = plan.ClaimsLake(_scratch())
    others = {"bad": ("skipped", 0), "none": ("empty", 0), "unread": ("empty", 0)}
    for good in (("loaded", 30), ("already_loaded", 0)):
        plan.run_days(spark, lake, bronze, listing, [d])
        ledger = plan.file_ledger(spark, lake, bronze, listing, [d]).collect()
        assert {r["file_name"]: (r["outcome"], r["rows_added"]) for r in ledger} == {"good": good, **others}
