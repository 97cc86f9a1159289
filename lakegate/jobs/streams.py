"""Streaming jobs: the landed tables of a folder are watched as file streams.

Each job keeps its checkpoint and output under a new folder of the shared
checkpoint folder, drains what has landed (available-now trigger) and
returns the final result.  Running the same job again on the same folders
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.plans.store import VersionedStore
from lakegate.session import work_folder
from lakegate.sources.tables import read_table
from lakegate.specs import BRONZE_DDL, CUSTOMER_EVENTS, DEFAULT_LAYOUT, MERGED_TABLES, SLICE, change_ddl
from lakegate.streaming.changes import (
    ChangeAppender,
    ChangeApplier,
    DailyResult,
    GateReporter,
    UpdateLog,
    drain,
    envelope,
    event_type_counts,
    single_file_glob,
    slice_landing_stats,
    watch,
)
from lakegate.streaming.claims import SilverAppender, read_silver


def _landed(root: str, table: str) -> str:
    return single_file_glob(f"{root.rstrip('/')}/{table}.parquet")


def _change_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    t = next(t for t in MERGED_TABLES if t.name == name)
    return watch(spark, _landed(root, DEFAULT_LAYOUT.changes[name]), change_ddl(t))


def stream_dedupe_changes(spark: SparkSession, root: str) -> DataFrame:
    """Landed event changes as a stream with re-deliveries dropped; each change once."""
    work = work_folder(spark, "stream-dedupe")
    sink = ChangeAppender(spark, f"{work}/changes")
    drain(_change_stream(spark, root, "customer_events"), sink, f"{work}/checkpoint")
    return sink.read(change_ddl(CUSTOMER_EVENTS))


def event_type_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming hourly counts of event changes by normalised type, late changes included."""
    work = work_folder(spark, "stream-hourly")
    counts = DailyResult(spark, f"{work}/counts", event_type_counts, "commit_ts", "hour")
    drain(_change_stream(spark, root, "customer_events"), ChangeAppender(spark, f"{work}/changes", counts), f"{work}/checkpoint")
    return counts.read()


def stream_feed_lag(spark: SparkSession, root: str) -> DataFrame:
    """Streaming per-slice landing statistics of each change table."""
    work = work_folder(spark, "stream-lag")
    cols = ["change_seq", "commit_ts", "landed_ts", *SLICE]
    stream = envelope({t.name: _change_stream(spark, root, t.name) for t in MERGED_TABLES}, cols)
    stats = DailyResult(spark, f"{work}/stats", slice_landing_stats, "run_date", "run_date")
    drain(stream, ChangeAppender(spark, f"{work}/changes", stats), f"{work}/checkpoint")
    return stats.read()


def stream_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Streaming quality-gate outcome per landing slice of the two checked tables."""
    work = work_folder(spark, "stream-gate")
    checked = [t for t in MERGED_TABLES if t.checked]
    stream = envelope({t.name: _change_stream(spark, root, t.name) for t in checked})
    log = UpdateLog(f"{work}/report")
    reporter = GateReporter(spark, f"{work}/landed", log, checked)
    drain(stream, reporter, f"{work}/checkpoint")
    reporter.close()
    out = log.read(spark, list(SLICE))
    return out.select(
        *SLICE,
        F.col("customer_events_rows").alias("events_rows"),
        F.col("customer_profile_rows").alias("profile_rows"),
        "passed",
        "failed_checks",
        "first_failed_order",
    )


def _applied(spark: SparkSession, root: str) -> ChangeApplier:
    """Apply all landed changes of a folder as a stream to new copies of its production tables."""
    work = work_folder(spark, "stream-apply")
    store = VersionedStore(spark, f"{work}/store")
    store.initialise({t.name: f"{root.rstrip('/')}/{DEFAULT_LAYOUT.production[t.name]}.parquet" for t in MERGED_TABLES})
    stream = envelope({t.name: _change_stream(spark, root, t.name) for t in MERGED_TABLES})
    snapshots = read_table(spark, root, "schema_snapshots")
    applier = ChangeApplier(store, snapshots, f"{work}/landed")
    drain(stream, applier, f"{work}/checkpoint")
    applier.close()
    return applier


def stream_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply landed changes as a stream with the batch job's drift check, gate and upsert.

    Returns the final customer_events production table.
    """
    return _applied(spark, root).store.read("customer_events")


def stream_replay_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per landing slice, whether the streamed apply merged it, and what stopped it if not."""
    return _applied(spark, root).judged().select(*SLICE, "status", "first_failure", "failed_table")


def claims_stream_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Landed bronze claim files streamed into tidy, de-duplicated silver rows per run date."""
    work = work_folder(spark, "stream-silver")
    stream = watch(spark, _landed(root, "claim_records"), BRONZE_DDL)
    drain(stream, SilverAppender(spark, f"{work}/silver"), f"{work}/checkpoint")
    return read_silver(spark, f"{work}/silver")
