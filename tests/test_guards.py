"""Schema drift, feed health and lake listing guards on small rows built here."""

from __future__ import annotations

import datetime as dt

from lakegate.functions.time import slot_calendar
from lakegate.operators.guards import drift_by_slot, feed_health, layer_file_audit, partition_readiness, schema_drift
from lakegate.specs import MERGED_TABLES

SNAP = "snapshot_id bigint, captured_at timestamp_ntz, table_name string, column_name string, data_type string, ordinal int"


def _snapshot(sid, at, overrides=None, drop_table=None):
    rows = []
    for t in MERGED_TABLES:
        if t.name == drop_table:
            continue
        cols = list(overrides.get(t.name, t.columns)) if overrides else list(t.columns)
        rows += [(sid, at, t.name, c, "string", i) for i, c in enumerate(cols)]
    return rows


def test_drift_cases(spark):
    at = dt.datetime(2025, 6, 1, 1)
    profile = ["customer_id", "tier", "risk_tier", "created_at", "updated_at"]
    reordered = ["updated_at", "customer_id", "segment", "risk_tier", "created_at"]
    cased = ["customer_id", "Segment", "risk_tier", "created_at", "updated_at"]
    data = (
        _snapshot(1, at, {"customer_profile": profile})
        + _snapshot(2, at, {"customer_profile": reordered})
        + _snapshot(3, at, {"customer_profile": cased})
        + _snapshot(4, at, drop_table="customer_profile")
        + [(4, at, "customer_notes", "note", "string", 0)]
    )
    out = {
        (r["snapshot_id"], r["table_name"]): r
        for r in schema_drift(spark.createDataFrame(data, SNAP), MERGED_TABLES).collect()
    }
    assert (out[(1, "customer_profile")]["added"], out[(1, "customer_profile")]["removed"]) == (["tier"], ["segment"])
    assert out[(2, "customer_profile")]["status"] == "ok"
    assert out[(3, "customer_profile")]["status"] == "drift"
    assert out[(4, "customer_profile")]["status"] == "unchecked"
    assert out[(4, "customer_profile")]["added"] == [] and out[(4, "customer_events")]["status"] == "ok"
    assert len(out) == 12


def test_drift_by_slot_uses_snapshots_captured_before_the_slot_ends(spark):
    ok = _snapshot(1, dt.datetime(2025, 6, 1, 1))
    bad = _snapshot(2, dt.datetime(2025, 6, 1, 4), drop_table="customer_events")
    slots = slot_calendar(spark, "2025-06-01", 1)
    verdict = {r["run_hour"]: r["drift_ok"] for r in drift_by_slot(spark.createDataFrame(ok + bad, SNAP), slots, MERGED_TABLES).collect()}
    assert verdict[0] is True
    assert verdict[4] is False and verdict[20] is False


def test_feed_health_statuses(spark):
    schema = "check_id bigint, checked_at timestamp_ntz, table_name string, task_status string, latency_seconds bigint"
    d = dt.datetime(2025, 6, 1)
    rows = [
        (1, d.replace(hour=0, minute=5), "customer_events", "running", 5),
        (2, d.replace(hour=0, minute=6), "customer_profile", "running", 9),
        (3, d.replace(hour=0, minute=7), "subscription_changes", "stopped", None),
        (4, d.replace(hour=0, minute=50), "subscription_changes", "running", 3),  # a later check wins
        (5, d.replace(hour=4, minute=1), "customer_events", "running", 1),
        (6, d.replace(hour=4, minute=2), "customer_profile", "Running", 1),
        (7, d.replace(hour=4, minute=3), "subscription_changes", "running", 2),
        (8, d.replace(hour=8, minute=3), "customer_events", "running", 2),
        (9, d.replace(hour=8, minute=3), "customer_notes", "running", 2),
    ]
    slots = slot_calendar(spark, "2025-06-01", 1)
    out = {r["run_hour"]: r for r in feed_health(spark.createDataFrame(rows, schema), slots, [t.name for t in MERGED_TABLES]).collect()}
    assert (out[0]["status"], out[0]["max_latency"]) == ("ok", 9)
    assert out[4]["status"] == "halted" and out[4]["not_running"] == 1
    assert out[8]["status"] == "failed" and out[8]["missing_tables"] == 2
    assert out[12]["missing_tables"] == 3 and out[12]["max_latency"] is None


LISTING = "object_key string, layer string, source_system string, run_date date, file_name string, size_bytes bigint, modified_at timestamp_ntz"


def test_readiness_and_layer_audit(spark):
    d1, d2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    at = dt.datetime(2025, 6, 3)
    objs = [(f"b/{i}", "bronze", "S", d1, f"part-{i}.parquet", 10, at) for i in range(10)]
    objs += [("b/x.tmp", "bronze", "S", d1, "x.tmp", 0, at), ("s/_SUCCESS", "silver", "S", d1, "_SUCCESS", 0, at)]
    objs += [("b2/p", "bronze", "S", d2, "part-0.parquet", 10, at)]
    listing = spark.createDataFrame(objs, LISTING)
    rows = spark.createDataFrame([("S", d1)] * 3, "source_system string, run_date date")
    parts = spark.createDataFrame([("S", d1), ("S", d2), ("S", dt.date(2025, 6, 3))], "source_system string, run_date date")
    ready = {r["run_date"]: r for r in partition_readiness(listing, rows, parts).collect()}
    assert (ready[d1]["objects"], ready[d1]["data_objects"], ready[d1]["bronze_rows"]) == (11, 10, 3)
    assert ready[d2]["available"] is True and ready[d2]["complete"] is False
    assert ready[dt.date(2025, 6, 3)]["available"] is False
    audit = {r["run_date"]: r for r in layer_file_audit(listing).collect()}
    assert audit[d1]["passed"] is True and audit[d1]["bronze_objects"] == 11
    assert audit[d2]["passed"] is False
