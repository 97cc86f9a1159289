"""Streams: restarts re-read nothing, late files join, and the streamed apply equals the replay."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lakegate.jobs import streams as stream_jobs
from lakegate.plans.cdc import replay
from lakegate.sources.tables import load_feed, read_table
from lakegate.specs import BRONZE_DDL, CUSTOMER_EVENTS, MERGED_TABLES, SLICE, change_ddl
from lakegate.plans.store import VersionedStore
from lakegate.streaming.changes import (
    ChangeAppender,
    ChangeApplier,
    GateReporter,
    UpdateLog,
    drain,
    envelope,
    run_until_drained,
    watch,
)
from lakegate.streaming.claims import SilverAppender, read_silver
from lakegate.operators.claims import bronze_to_silver
from tests.conftest import data_dir, normalise


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_deduped_stream_keeps_each_change_once_across_restarts_and_late_landings(spark):
    events = read_table(spark, data_dir("sf0.001"), "cdc_events")
    landing, work = _scratch(), _scratch()
    events.where(F.col("run_date") < "2025-07-01").write.parquet(f"{landing}/part=1")
    sink = ChangeAppender(spark, f"{work}/out")

    def run():
        drain(watch(spark, f"{landing}/*", change_ddl(CUSTOMER_EVENTS)), sink, f"{work}/ck")

    run()
    # A later landing delivers every early change again, adds the rest, and holds a made-up change ten days late.
    last = events.agg(F.max("commit_ts"), F.max("change_seq")).first()
    late = events.limit(1).withColumns({"change_seq": F.lit(last[1] + 1), "commit_ts": F.lit(last[0]) - F.expr("interval 10 days")})
    events.unionByName(late).write.parquet(f"{landing}/part=2")
    run()
    run()
    out = sink.read(change_ddl(CUSTOMER_EVENTS))
    assert normalise(out.collect()) == normalise(events.unionByName(late).dropDuplicates(["change_seq"]).collect())


def test_silver_stream_joins_late_files_and_restarts_without_repeats(spark):
    bronze = read_table(spark, data_dir("sf0.001"), "claim_records")
    landing, work = _scratch(), _scratch()
    first_day = bronze.agg(F.min("run_date")).first()[0]
    bronze.where(F.col("run_date") != first_day).write.parquet(f"{landing}/a")
    sink = SilverAppender(spark, f"{work}/silver")

    def run():
        stream = watch(spark, f"{landing}/*", BRONZE_DDL)
        run_until_drained(stream.writeStream.foreachBatch(sink), f"{work}/ck")

    run()
    # the first day's file lands late, together with a re-sent copy of everything
    bronze.where(F.col("run_date") == first_day).write.parquet(f"{landing}/b")
    bronze.write.parquet(f"{landing}/c")
    run()
    run()
    assert normalise(read_silver(spark, f"{work}/silver").collect()) == normalise(bronze_to_silver(bronze).collect())


def test_streamed_apply_equals_the_replay_without_health(spark):
    root = data_dir("sf0.001")
    streamed = stream_jobs.stream_apply_changes(spark, root)
    feed = load_feed(spark, root)
    slices = None
    for df in feed.changes.values():
        s = df.select(*SLICE).distinct()
        slices = s if slices is None else slices.union(s).distinct()
    final, _ = replay(feed, slices, use_health=False)
    assert normalise(streamed.collect()) == normalise(final["customer_events"].collect())


def test_slices_landing_table_by_table_are_gated_and_applied_whole(spark):
    feed = load_feed(spark, data_dir("sf0.001"))
    days = F.col("run_date") < "2025-06-04"
    changes = {t: df.where(days) for t, df in feed.changes.items()}
    feed.changes = changes
    landing, work = _scratch(), _scratch()
    for t in changes:
        os.makedirs(f"{landing}/{t}")
    store = VersionedStore(spark, f"{work}/store")
    store.initialise(feed.production_paths)

    def run(checkpoint, close=False):
        stream = envelope({t.name: watch(spark, f"{landing}/{t.name}", change_ddl(t)) for t in MERGED_TABLES})
        applier = ChangeApplier(store, feed.snapshots, f"{work}/landed")
        reporter = GateReporter(spark, f"{work}/landed-gate", UpdateLog(f"{work}/gate"))

        def both(batch, batch_id):
            applier(batch, batch_id)
            reporter(batch.where(F.col("table_name") != "subscription_changes"), batch_id)

        drain(stream, both, f"{work}/{checkpoint}/ck")
        if close:
            applier.close()
            reporter.close()

    # Each table lands in a run of its own; the events land first, in two parts.
    early = F.col("run_date") < "2025-06-02"
    changes["customer_events"].where(early).write.mode("append").parquet(f"{landing}/customer_events")
    run("a")
    changes["customer_events"].where(~early).write.mode("append").parquet(f"{landing}/customer_events")
    changes["customer_profile"].write.mode("append").parquet(f"{landing}/customer_profile")
    run("a")
    changes["subscription_changes"].write.mode("append").parquet(f"{landing}/subscription_changes")
    run("a")
    # A new checkpoint on the same store reads everything again and judges only what waits.
    run("b", close=True)

    slices = changes["customer_events"].select(*SLICE)
    for df in list(changes.values())[1:]:
        slices = slices.union(df.select(*SLICE))
    final, _ = replay(feed, slices.distinct(), use_health=False)
    for name, rows in final.items():
        assert normalise(store.read(name).collect()) == normalise(rows.collect())
        assert store.rows(name) == rows.count()
    gated = UpdateLog(f"{work}/gate").read(spark, list(SLICE))
    checked = changes["customer_events"].select(*SLICE).union(changes["customer_profile"].select(*SLICE)).distinct()
    assert gated.count() == checked.count()
    assert gated.where("customer_profile_rows > 0").count() == changes["customer_profile"].select(*SLICE).distinct().count()


def test_rows_of_closed_slices_are_applied_as_if_they_had_landed_in_time(spark):
    feed = load_feed(spark, data_dir("sf0.001"))
    feed.changes = {t: df.where(F.col("run_date") < "2025-06-05") for t, df in feed.changes.items()}
    landing, work = _scratch(), _scratch()
    store = VersionedStore(spark, f"{work}/store")
    store.initialise(feed.production_paths)
    # Every fifth change of the first days lands after its slice; the last day lands last.
    late, last_day = F.col("change_seq") % 5 == 0, F.col("run_date") >= "2025-06-04"
    parts = {"a": ~late & ~last_day, "b": late & (F.col("run_date") == "2025-06-02"), "c": last_day, "d": late & (F.col("run_date") != "2025-06-02")}

    def land(part):
        for t, df in feed.changes.items():
            df.where(parts[part]).write.parquet(f"{landing}/{t}/{part}")
        # A new applier each time, as after a restart.
        applier = ChangeApplier(store, feed.snapshots, f"{work}/landed")
        drain(envelope({t.name: watch(spark, f"{landing}/{t.name}/*", change_ddl(t)) for t in MERGED_TABLES}), applier, f"{work}/ck")
        return applier

    land("a").close()  # the window is closed before all has landed
    early = store.latest()["version"]
    land("b")
    assert store.latest()["version"] == early + 1
    land("c").close()
    applier = land("d")
    version = store.latest()["version"]
    applier.close()
    assert store.latest()["version"] == version

    slices = None
    for df in feed.changes.values():
        slices = df.select(*SLICE) if slices is None else slices.union(df.select(*SLICE))
    final, outcomes = replay(feed, slices.distinct(), use_health=False)
    for name, rows in final.items():
        assert normalise(store.read(name).collect()) == normalise(rows.collect())
    columns = ["run_date", "run_hour", "status", "first_failure", "failed_table"]
    assert normalise(applier.judged().select(*columns).collect()) == normalise(outcomes.select(*columns).collect())
