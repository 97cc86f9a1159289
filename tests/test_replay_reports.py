"""Replay reports and the catch-up run against a plain simulation, slot by slot, on collected rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from lakegate.jobs import cdc
from lakegate.plans.cdc import run_catch_up, run_slice, slot_outcomes, table_after, undo_day
from lakegate.functions.time import slot_calendar
from lakegate.plans.store import VersionedStore
from lakegate.session import work_folder
from lakegate.sources.tables import load_feed
from lakegate.specs import MERGED_TABLES
from tests.conftest import assert_same_rows, data_dir

DAY = dt.timedelta(days=1)


class Feed:
    """Landed changes and production rows held in lists, with the job's steps in plain Python."""

    def __init__(self, spark, root):
        feed = load_feed(spark, root)
        self.landed = {t.name: defaultdict(dict) for t in MERGED_TABLES}
        self.production = {}
        for t in MERGED_TABLES:
            for r in feed.changes[t.name].collect():
                self.landed[t.name][r["run_date"], r["run_hour"]][r["change_seq"]] = r
            self.production[t.name] = [tuple(r) for r in feed.production[t.name].select(*t.columns).collect()]

    def staged(self, t, slot):
        """(order, key or None, row) for every staged row."""
        best, loose = {}, []
        for r in self.landed[t.name][slot].values():
            key = tuple(r[k] for k in t.keys)
            one = ((r["commit_ts"], r["change_seq"]), key, tuple(r[c] for c in t.columns))
            if None in key:
                loose.append((one[0], None, one[2]))
            elif key not in best or best[key][0] < one[0]:
                best[key] = one
        return [*best.values(), *loose]

    def passes(self, slot):
        for t in MERGED_TABLES:
            rows = [dict(zip(t.columns, row, strict=True)) for _, _, row in self.staged(t, slot)]
            if t.checked and (
                not rows
                or any(sum(r[c] is None for r in rows) / len(rows) > t.null_threshold for c in t.null_checked)
                or max(Counter(tuple(r[k] for k in t.keys) for r in rows).values()) > 1
            ):
                return False
        return True

    def upsert(self, t, staged):
        keys = {key for _, key, _ in staged if key}
        at = [t.columns.index(k) for k in t.keys]
        rest = [r for r in self.production[t.name] if tuple(r[i] for i in at) not in keys]
        self.production[t.name] = rest + [row for _, _, row in staged]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_gate_replay(spark, folder):
    root = data_dir(folder)
    sim = Feed(spark, root)
    found = {(r["run_date"], r["run_hour"], r["table_name"]): r for r in cdc.cdc_full_gate_replay(spark, root).collect()}
    assert len(found) == 3 * 360
    failures = Counter()
    for date, hour in sorted({k[:2] for k in found}):
        first = found[date, hour, "customer_events"]
        swings = []
        for t in MERGED_TABLES:
            now, before = (len(sim.landed[t.name][d, hour]) for d in (date, date - DAY))
            if t.checked and before and abs(now - before) > before / 2:
                swings.append(t.name)
        if first["status"] == "succeeded":
            assert not swings and sim.passes((date, hour))
            for t in MERGED_TABLES:
                sim.upsert(t, sim.staged(t, (date, hour)))
        if first["first_failure"] == "row_count_delta":
            assert first["failed_table"] == swings[0]
        failures[first["first_failure"]] += 1
        for t in MERGED_TABLES:
            row = found[date, hour, t.name]
            assert row["production_rows"] == len(sim.production[t.name])
            assert row[3:6] == first[3:6]
    assert failures["row_count_delta"] and failures[None]


def test_catch_up_leaves_newer_rows_alone(spark):
    root = data_dir("sf0.01")
    sim, feed = Feed(spark, root), load_feed(spark, root)
    slots = slot_calendar(spark, "2025-06-01", 60)
    merged = {t.name: {} for t in MERGED_TABLES}
    want = {}

    def merge(slot, late):
        for t in MERGED_TABLES:
            seen, staged = merged[t.name], sim.staged(t, slot)
            kept = [s for s in staged if not (late and s[1] in seen and seen[s[1]] > s[0])]
            sim.upsert(t, kept)
            seen.update({key: max(order, seen.get(key, order)) for order, key, _ in staged if key})
            if late:
                want[*slot, t.name] = ("succeeded", len(kept), len(staged) - len(kept))

    rows = sorted(slot_outcomes(feed, slots).collect(), key=lambda r: r[:2])
    for r in rows:
        if r["status"] == "succeeded":
            merge(r[:2], False)
    for r in rows:
        if r["first_failure"] in ("health", "drift"):
            if sim.passes(r[:2]):
                merge(r[:2], True)
            else:
                want.update({(*r[:2], t.name): ("failed", 0, 0) for t in MERGED_TABLES})
    store = VersionedStore(spark, work_folder(spark, "catch-up"))
    store.initialise(feed.production_paths)
    run_catch_up(store, feed, slots, "june")
    # A restart finds the run published and merges nothing again.
    report = run_catch_up(store, feed, slots, "june")
    assert store.latest()["version"] == 1
    for t in MERGED_TABLES:
        assert_same_rows(store.read(t.name).select(*t.columns).collect(), sim.production[t.name])
    assert {(*r[:2], r["table_name"]): (r["status"], r["merged"], r["older"]) for r in report.collect()} == want
    assert any(older for _, _, older in want.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_undoing_a_day_leaves_what_other_slots_brought(spark, folder):
    root = data_dir(folder)
    sim, feed = Feed(spark, root), load_feed(spark, root)
    path = f"{work_folder(spark, 'outcomes')}/o"
    slot_outcomes(feed, slot_calendar(spark, "2025-06-01", 60)).write.parquet(path)
    outcomes = spark.read.parquet(path)
    ran = sorted(r[:2] for r in outcomes.where("status = 'succeeded'").collect())
    day = next(d for d in (dt.date(2025, 6, 20) + i * DAY for i in range(30)) if sum(s[0] == d for s in ran) > 1)
    store = VersionedStore(spark, work_folder(spark, "undo"))
    store.initialise(feed.production_paths)
    store.publish({t.name: table_after(feed, t, outcomes) for t in MERGED_TABLES}, "replay")
    rows = {t.name: store.rows(t.name) for t in MERGED_TABLES}
    for _ in range(2):
        report = {r["table_name"]: r for r in undo_day(store, feed, outcomes, day, "undo").collect()}
    assert store.latest()["version"] == 2
    for slot in ran:
        if slot[0] != day:
            for t in MERGED_TABLES:
                sim.upsert(t, sim.staged(t, slot))
    for t in MERGED_TABLES:
        assert_same_rows(store.read(t.name).select(*t.columns).collect(), sim.production[t.name])
        assert report[t.name]["out"] > 0 and rows[t.name] - report[t.name]["out"] + report[t.name]["back"] == store.rows(t.name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_production_log_reconcile(spark, folder):
    root = data_dir(folder)
    sim = Feed(spark, root)
    outcomes = {tuple(r[:2]): r["status"] for r in cdc.cdc_replay_outcomes(spark, root).collect()}
    for slot in sorted(s for s, status in outcomes.items() if status == "succeeded"):
        for t in MERGED_TABLES:
            sim.upsert(t, sim.staged(t, slot))
    want = []
    for t in MERGED_TABLES:
        held, latest = defaultdict(list), {}
        for row in sim.production[t.name]:
            held[tuple(row[t.columns.index(k)] for k in t.keys)].append(row)
        for slot in sim.landed[t.name]:
            for order, key, row in sim.staged(t, slot):
                if key and (key not in latest or latest[key][0] < order):
                    latest[key] = (order, row, slot)
        for key, (order, row, slot) in latest.items():
            if held[key] != [row]:
                cause = outcomes.get(slot, "not_run")
                state = "stale" if held[key] else "missing"
                want.append((t.name, order[1], key[0], key[1] if len(key) > 1 else None, state, *slot,
                             "overwritten" if cause == "succeeded" else cause))
    assert_same_rows(cdc.production_log_reconcile(spark, root).collect(), want)


def test_single_slice_with_the_row_count_check(spark):
    root = data_dir("sf0.01")
    feed = load_feed(spark, root)
    outcomes = slot_outcomes(feed, slot_calendar(spark, "2025-06-01", 60), max_delta=0.5, lenient_drift=True)
    slot = outcomes.where("first_failure = 'row_count_delta'").orderBy("run_date", "run_hour").first()
    store = VersionedStore(spark, work_folder(spark, "full-gate"))
    store.initialise(feed.production_paths)
    one = run_slice(spark, feed, store, slot["run_date"], slot["run_hour"], max_delta=0.5, lenient_drift=True)
    assert (one.status, one.first_failure, one.failed_table) == tuple(slot[2:5])
