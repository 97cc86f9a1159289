"""Jobs without reference SQL, checked against brute-force Python or exact counts."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from lakegate.functions.time import slot_calendar
from lakegate.jobs import cdc, changelog, claims, streams
from lakegate.operators.guards import frame_drift
from lakegate.plans.cdc import slot_outcomes
from lakegate.sources.tables import load_feed, read_table
from lakegate.specs import MERGED_TABLES
from tests.conftest import data_dir

ROOT = "sf0.01"


def _strict_object(text):
    def reject(_):
        raise ValueError("not a JSON number")

    try:
        return isinstance(json.loads(text, parse_constant=reject), dict)
    except ValueError:
        return False


def test_event_metadata_check_matches_python(spark):
    events = read_table(spark, data_dir(ROOT), "cdc_events").dropDuplicates(["change_seq"])
    expected = {}
    for r in events.select("run_date", "run_hour", "metadata").collect():
        e = expected.setdefault((r[0], r[1]), [0, 0, 0, 0, None])
        m = r[2]
        e[0] += 1
        if m is None:
            e[1] += 1
            continue
        e[2] += 0 if _strict_object(m) else 1
        e[3] += 1 if len(m) > 4096 else 0
        e[4] = len(m) if e[4] is None else max(e[4], len(m))
    got = {(r[0], r[1]): list(r[2:]) for r in changelog.event_metadata_check(spark, data_dir(ROOT)).collect()}
    assert got == expected


def test_distinct_estimates_are_within_two_percent(spark):
    events = read_table(spark, data_dir(ROOT), "cdc_events")
    exact = {r[0]: r[1] for r in events.groupBy("run_date").agg(F.count_distinct("customer_id")).collect()}
    for r in changelog.approx_customers_by_day(spark, data_dir(ROOT)).collect():
        assert abs(r["customers_estimate"] - exact[r["run_date"]]) <= 0.02 * exact[r["run_date"]]
    bronze = read_table(spark, data_dir(ROOT), "claim_records")
    exact = {r[0]: r[1] for r in bronze.groupBy("run_date").agg(F.count_distinct(F.trim("member_id"))).collect()}
    for r in claims.approx_members_by_date(spark, data_dir(ROOT)).collect():
        assert abs(r["members_estimate"] - exact[r["run_date"]]) <= 0.02 * exact[r["run_date"]]


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_quantiles_are_within_the_rank_error(spark):
    fact = claims.fact_rows(spark, data_dir(ROOT)).where(F.col("provider_id").isNotNull() & F.col("claim_amount").isNotNull())
    amounts = {}
    for r in fact.select("provider_id", "claim_amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in claims.amount_quantiles_by_provider(spark, data_dir(ROOT)).collect():
        vals = amounts[r["provider_id"]]
        assert r["claims"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50"]) and _rank_ok(vals, 0.95, r["p95"])
    lags = {}
    events = read_table(spark, data_dir(ROOT), "cdc_events").dropDuplicates(["change_seq"])
    for r in events.select("run_date", "commit_ts", "landed_ts").collect():
        lags.setdefault(r[0], []).append(math.floor((r[2] - r[1]).total_seconds()))
    for r in changelog.approx_lag_quantiles(spark, data_dir(ROOT)).where("table_name = 'customer_events'").collect():
        vals = lags[r["run_date"]]
        assert r["changes"] == len(vals) and r["max_lag"] == max(vals)
        assert _rank_ok(vals, 0.5, r["p50"]) and _rank_ok(vals, 0.99, r["p99"])


def test_stream_gate_report_agrees_with_the_batch_gate(spark):
    root = data_dir("sf0.001")
    streamed = {(r["run_date"], r["run_hour"]): r for r in streams.stream_gate_report(spark, root).collect()}
    feed = load_feed(spark, root)
    slices = feed.changes["customer_events"].select("run_date", "run_hour").union(
        feed.changes["customer_profile"].select("run_date", "run_hour")
    ).distinct()
    assert len(streamed) == slices.count()
    for d, h in list(streamed)[:6]:
        gate = {r["check_order"]: r["passed"] for r in cdc.quality_gate(spark, root, d, h).collect()}
        row = streamed[(d, h)]
        assert row["passed"] == all(gate.values())
        assert row["failed_checks"] == sum(1 for v in gate.values() if not v)
        assert row["first_failed_order"] == (min((k for k, v in gate.items() if not v), default=None))


def test_batch_run_status_agrees_with_slot_outcomes(spark):
    root = data_dir("sf0.001")
    feed = load_feed(spark, root)
    outcomes = {(r["run_date"], r["run_hour"]): r["status"] for r in slot_outcomes(feed, slot_calendar(spark, "2025-06-01", 60)).collect()}
    for status in ("succeeded", "failed", "halted"):
        d, h = next(k for k, v in sorted(outcomes.items()) if v == status)
        rows = cdc.cdc_batch_run(spark, root, d, h).collect()
        assert {r["status"] for r in rows} == {status}
        prod = {t: read_table(spark, root, p).count() for t, p in (("customer_events", "prod_events"),)}
        if status != "succeeded":
            assert next(r for r in rows if r["table_name"] == "customer_events")["production_rows"] == prod["customer_events"]


def test_streamed_outcomes_equal_the_batch_replay_without_health(spark):
    root = data_dir("sf0.001")
    feed = load_feed(spark, root)
    streamed = {tuple(r)[:2]: tuple(r)[2:] for r in streams.stream_replay_outcomes(spark, root).collect()}
    landed = {tuple(r) for df in feed.changes.values() for r in df.select("run_date", "run_hour").distinct().collect()}
    assert set(streamed) == landed
    batch = slot_outcomes(feed, slot_calendar(spark, "2025-06-01", 60), use_health=False)
    want = {(r["run_date"], r["run_hour"]): (r["status"], r["first_failure"], r["failed_table"]) for r in batch.collect()}
    assert all(streamed[s] == want[s] for s in landed & set(want))


def test_landed_schema_drift_on_the_landed_tables(spark):
    rows = {r["table_name"]: r for r in cdc.landed_schema_drift(spark, data_dir(ROOT)).collect()}
    assert set(rows) == {"customer_events", "customer_profile", "subscription_changes"}
    assert all(r["status"] == "ok" for r in rows.values())


def test_landed_schema_drift_names_a_table_whose_columns_changed(spark):
    feed = load_feed(spark, data_dir(ROOT))
    drifted = feed.changes | {"customer_profile": feed.changes["customer_profile"].withColumnRenamed("segment", "tier")}
    rows = {r["table_name"]: r["status"] for r in frame_drift(spark, drifted, MERGED_TABLES).collect()}
    assert rows == {"customer_events": "ok", "customer_profile": "drift", "subscription_changes": "ok"}
