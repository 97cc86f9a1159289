"""The inventory of a written lake, with uploads that its rows can't show.  All claim rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from lakegate.jobs import claims
from lakegate.plans.claims import ClaimsLake, ingest_days, read_layer, source_to_fact, written_listing
from lakegate.plans.inventory import audit_lake, complete_dates, lake_listing
from lakegate.plans.store import Fs
from lakegate.sources.tables import read_table
from lakegate.specs import BRONZE_COLUMNS, BRONZE_DDL
from tests.conftest import assert_same_rows, data_dir

DAYS = [dt.date(2025, 6, d) for d in (1, 2, 3)]


def claim(i: int, system: str | None, day: dt.date) -> tuple:
    known = {"claim_id": f"C{i}", "claim_amount": "5.00", "source_system": system, "run_date": day, "file_name": "f"}
    return tuple(known.get(c) for c in BRONZE_COLUMNS)


def test_empty_unfinished_and_unmarked_uploads_are_found(spark):
    lake = ClaimsLake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert lake_listing(spark, lake.root, DAYS).count() == 0
    rows = [claim(i, system, day) for i, system in enumerate(("A/B", "C", None)) for day in DAYS[:2]]
    source_to_fact(spark, lake, spark.createDataFrame(rows, BRONZE_DDL), DAYS)
    first = f"{lake.root}/bronze/system=A%2FB/run_date=2025-06-01"
    for name in ("late upload.parquet", "half.parquet.tmp"):
        open(f"{first}/{name}", "w").close()
    # A folder without a marker, for a date that never reached silver.
    os.makedirs(f"{lake.root}/bronze/system=C/run_date=2025-06-03")
    open(f"{lake.root}/bronze/system=C/run_date=2025-06-03/half.parquet.tmp", "w").close()

    listing = lake_listing(spark, lake.root, DAYS)
    assert complete_dates(listing) == DAYS[:2]
    sizes = {r["object_key"]: r["size_bytes"] for r in listing.collect()}
    assert sizes["bronze/system=A%2FB/run_date=2025-06-01/late upload.parquet"] == 0
    assert sum(size > 0 for size in sizes.values()) == 6 + 2 + 2
    audit = {
        (r["source_system"], r["run_date"].day): tuple(r[2:]) for r in audit_lake(listing, read_layer(spark, lake, "bronze", DAYS)).collect()
    }
    whole = (2, 1, 0, True, 1, 1, 1, True)
    assert audit == {
        ("A/B", 1): (4, 2, 2, True, 1, 1, 1, False),
        ("C", 1): whole, ("", 1): whole, ("A/B", 2): whole, ("C", 2): whole, ("", 2): whole,
        ("C", 3): (1, 0, 1, False, 0, 0, 0, False),
    }


def test_the_job_leaves_a_lake_that_passes(spark):
    root = data_dir("sf0.001")
    found = claims.claims_lake_audit(spark, root).collect()
    bronze = read_table(spark, root, "claim_records")
    want = {(r[0], r[1]): r[2] for r in bronze.groupBy("source_system", "run_date").count().collect()}
    assert {(r["source_system"], r["run_date"]): r["bronze_rows"] for r in found} == want
    assert all(r["empty_objects"] == 0 and r["data_objects"] > 0 for r in found)


def test_the_driver_does_not_ask_for_every_partition(spark, monkeypatch):
    asked, path = [], Fs._path
    monkeypatch.setattr(Fs, "_path", lambda self, p: asked.append(p) or path(self, p))
    calls = []
    for systems in (1, 6):
        lake = ClaimsLake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        rows = [claim(i, f"S{i}", day) for i in range(systems) for day in DAYS]
        asked.clear()
        ingest_days(spark, lake, spark.createDataFrame(rows, BRONZE_DDL), DAYS)
        listing = written_listing(spark, lake, DAYS)
        assert complete_dates(listing) == DAYS and listing.count() == 2 * systems * len(DAYS)
        calls.append(len(asked))
    assert calls[0] == calls[1]


def test_a_first_upload_starts_no_process_per_file_and_equals_a_repeated_one(spark):
    lake = ClaimsLake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    systems = ("A/B", "x=1 %2F?", "ü{}[]^~", "'\"#*:\\", "", None)
    rows = [claim(i, system, day) for i, system in enumerate(systems) for day in DAYS]
    # One partition of many small batches.
    rows += [claim(i, "big", DAYS[1]) for i in range(100)]
    source, found = spark.createDataFrame(rows, BRONZE_DDL), []
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        for _ in range(2):
            ingested = ingest_days(spark, lake, source, DAYS)
            assert {d: n for d, (_, n) in ingested.items()} == {DAYS[0]: 6, DAYS[1]: 106, DAYS[2]: 6}
            files = {folder: names for folder, _, names in os.walk(f"{lake.root}/bronze") if "run_date=" in folder}
            # Hadoop leaves a checksum beside each file that it starts a process for.
            found.append((sorted(files), any(name.endswith(".crc") for names in files.values() for name in names)))
            assert_same_rows(read_layer(spark, lake, "bronze", DAYS).collect(), source.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    # Spark's own writer replaces partitions that exist, so both name folders alike.
    assert found == [(found[0][0], False), (found[0][0], True)]


def test_stores_that_only_hadoop_knows_are_listed_and_marked_alike(spark, monkeypatch):
    listings = []
    for reached in (True, False):
        if not reached:
            monkeypatch.setattr(Fs, "_for_tasks", lambda self, root: None)
        lake = ClaimsLake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        ingest_days(spark, lake, spark.createDataFrame([claim(i, s, DAYS[0]) for i, s in enumerate(("A/B", None))], BRONZE_DDL), DAYS)
        found = lake_listing(spark, lake.root, DAYS).collect()
        # Names of data files differ from run to run.
        listings.append(sorted((r["object_key"].rsplit("/", 1)[0], r["source_system"] or "", r["file_name"][:4], r["size_bytes"]) for r in found))
    assert listings[0] == listings[1] and len(listings[0]) == 4
