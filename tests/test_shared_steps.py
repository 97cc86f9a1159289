"""Change jobs do shared work once.  All change rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

from lakegate.functions.time import slot_calendar
from lakegate.jobs import cdc as jobs
from lakegate.plans import cdc as plan
from lakegate.plans.store import VersionedStore
from lakegate.sources.tables import ChangeFeed
from lakegate.specs import MERGED_DDL, MERGED_TABLES, change_ddl

DAY = dt.date(2025, 6, 1)


def made_up_feed(spark) -> ChangeFeed:
    """Three equal changes of every table in the slot of 4 o'clock, and no replication check."""
    feed, at = ChangeFeed(), dt.datetime(2025, 6, 1, 5)
    for t in MERGED_TABLES:
        row = (1, *(7 if c.endswith("_id") else None for c in t.columns), at, at, DAY, 4)
        feed.changes[t.name] = spark.createDataFrame([row] * 3, change_ddl(t))
        feed.production[t.name] = spark.createDataFrame([], MERGED_DDL[t.name])
    feed.feed_status = spark.createDataFrame(
        [], "check_id bigint, checked_at timestamp_ntz, table_name string, task_status string, latency_seconds bigint"
    )
    feed.snapshots = spark.createDataFrame([], "snapshot_id bigint, captured_at timestamp_ntz, table_name string, column_name string")
    return feed


def test_empty_slots_are_found_from_one_row_per_slot(spark, monkeypatch, capsys):
    feed = made_up_feed(spark)
    monkeypatch.setattr(jobs, "load_feed", lambda *_: feed)
    found = jobs.empty_batches(spark, "", DAY, 1)
    assert sorted(map(tuple, found.collect())) == sorted((t.name, DAY, h) for t in MERGED_TABLES for h in (0, 8, 12, 16, 20))
    capsys.readouterr()
    found.explain()
    assert "HashAggregate(keys=[run_date" in capsys.readouterr().out


def test_stopped_slots_are_judged_once_for_all_tables(spark, monkeypatch):
    feed, store = made_up_feed(spark), VersionedStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for name, rows in feed.production.items():
        feed.production_paths[name] = f"{store.root}/before/{name}"
        rows.write.parquet(feed.production_paths[name])
    store.initialise(feed.production_paths)
    read, catch_up = [], plan.catch_up

    def watched(feed, outcomes, tables, *verdict):
        read.extend(path for v in verdict for path in v.inputFiles())
        return catch_up(feed, outcomes, tables, *verdict)

    monkeypatch.setattr(plan, "catch_up", watched)
    report = plan.run_catch_up(store, feed, slot_calendar(spark, DAY, 1), "made-up").collect()
    assert read and all(store.root in path for path in read)
    assert len(report) == 6 * len(MERGED_TABLES)
