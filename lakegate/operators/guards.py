"""Guards that decide whether a batch may be processed at all.

* schema drift: a merged table's column names against its contract;
* feed health: the replication task's latest check per slot and table;
* readiness and layer audits: what a lake listing says about partitions;
* change lag: freshness of the feed computed from the change rows.

Drift compares names as case-sensitive string values, so a rename is one
addition and one removal, while a reorder or a type change is not drift.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.functions.time import slot_hour, slot_start, whole_seconds_between
from lakegate.operators.compaction import dedupe_changes
from lakegate.specs import CHANGE_LOG_COLUMNS, MARKER_NAME, RUNNING_STATUS, SLOT_HOURS, TEMP_SUFFIX, MergedTable


def _empty_names() -> Column:
    return F.array().cast("array<string>")


def _expected(tables: Sequence[MergedTable]) -> Column:
    """Expected column names of the row's ``table_name``."""
    pairs = []
    for t in tables:
        pairs += [F.lit(t.name), F.array(*[F.lit(c) for c in t.columns])]
    return F.element_at(F.create_map(*pairs), F.col("table_name"))


def _drift_columns(actual: Column, tables: Sequence[MergedTable]) -> list[Column]:
    expected = _expected(tables)
    present = actual.isNotNull()
    added = F.when(present, F.array_sort(F.array_except(actual, expected))).otherwise(_empty_names())
    removed = F.when(present, F.array_sort(F.array_except(expected, actual))).otherwise(_empty_names())
    status = (
        F.when(~present, "unchecked")
        .when((F.size(added) > 0) | (F.size(removed) > 0), "drift")
        .otherwise("ok")
    )
    return [added.alias("added"), removed.alias("removed"), status.alias("status")]


def schema_drift(snapshots: DataFrame, tables: Sequence[MergedTable]) -> DataFrame:
    """Per catalog snapshot and merged table: names added, removed, and status.

    ``snapshots`` has one row per column: (snapshot_id, table_name,
    column_name, ...).  A table missing from a snapshot is 'unchecked';
    tables without a contract are ignored.
    """
    names = [t.name for t in tables]
    actual = (
        snapshots.where(F.col("table_name").isin(names))
        .groupBy("snapshot_id", "table_name")
        .agg(F.collect_set("column_name").alias("actual"))
    )
    grid = snapshots.select("snapshot_id").distinct().select(
        "snapshot_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name")
    )
    return grid.join(actual, ["snapshot_id", "table_name"], "left").select(
        "snapshot_id", "table_name", *_drift_columns(F.col("actual"), tables)
    )


def frame_drift(spark: SparkSession, frames: Mapping[str, DataFrame], tables: Sequence[MergedTable]) -> DataFrame:
    """Drift of DataFrames' own column names, less the change-log columns.

    Only schemas are read, never rows.
    """
    rows = [
        (t.name, [c for c in frames[t.name].columns if c not in CHANGE_LOG_COLUMNS] if t.name in frames else None)
        for t in tables
    ]
    inventory = spark.createDataFrame(rows, "table_name string, actual array<string>")
    return inventory.select("table_name", *_drift_columns(F.col("actual"), tables))


def drift_by_slot(
    snapshots: DataFrame, slots: DataFrame, tables: Sequence[MergedTable], lenient: bool = False
) -> DataFrame:
    """Per slot, the drift verdict of the latest snapshot captured before the slot ends.

    Returns (run_date, run_hour, snapshot_id, drift_ok, unchecked); ``unchecked``
    lists the merged tables missing from that snapshot, which are all where no
    snapshot precedes the slot.  ``drift_ok`` is false when any merged table
    drifted or, unless ``lenient``, is unchecked.  This is an as-of lookup: snapshots
    and slot ends are merged into one time line and the last snapshot seen is
    carried forward.  The time line has one row per snapshot and per slot, so
    it follows the catalog history and the calendar, not the data volume.
    """
    passed = F.col("status") != "drift" if lenient else F.col("status") == "ok"
    verdict = schema_drift(snapshots, tables).groupBy("snapshot_id").agg(
        F.bool_and(passed).alias("ok"),
        F.array_sort(F.collect_list(F.when(F.col("status") == "unchecked", F.col("table_name")))).alias("unchecked"),
    )
    captured = snapshots.groupBy("snapshot_id").agg(F.max("captured_at").alias("at"))
    snaps = captured.join(verdict, "snapshot_id").select(
        F.col("at"),
        F.lit(1).alias("kind"),
        F.struct("at", "snapshot_id", "ok", "unchecked").alias("snap"),
        F.lit(None).cast("date").alias("run_date"),
        F.lit(None).cast("int").alias("run_hour"),
    )
    ends = slots.select(
        (slot_start("run_date", "run_hour") + F.make_dt_interval(F.lit(0), F.lit(SLOT_HOURS))).alias("at"),
        F.lit(0).alias("kind"),
        F.lit(None).cast(snaps.schema["snap"].dataType).alias("snap"),
        "run_date",
        "run_hour",
    )
    timeline = Window.orderBy("at", "kind", F.col("snap.snapshot_id")).rowsBetween(Window.unboundedPreceding, 0)
    carried = snaps.unionByName(ends).withColumn("_last", F.last("snap", ignorenulls=True).over(timeline))
    return carried.where(F.col("kind") == 0).select(
        "run_date",
        "run_hour",
        F.col("_last.snapshot_id").alias("snapshot_id"),
        F.coalesce(F.col("_last.ok"), F.lit(lenient)).alias("drift_ok"),
        F.coalesce(F.col("_last.unchecked"), F.array(*[F.lit(n) for n in sorted(t.name for t in tables)])).alias("unchecked"),
    )


def latest_checks(feed_status: DataFrame, tables: Sequence[str]) -> DataFrame:
    """The latest replication check per slot and table (ties: greatest check id)."""
    checks = feed_status.where(F.col("table_name").isin(list(tables))).select(
        F.to_date("checked_at").alias("run_date"),
        slot_hour("checked_at").alias("run_hour"),
        "table_name",
        F.struct("checked_at", "check_id", "task_status", "latency_seconds").alias("c"),
    )
    return (
        checks.groupBy("run_date", "run_hour", "table_name")
        .agg(F.max("c").alias("c"))
        .select("run_date", "run_hour", "table_name", "c.*")
    )


def feed_health(feed_status: DataFrame, slots: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Per slot: tables without a check, checks not exactly 'running', status, worst latency.

    status is 'failed' when a table has no check in the slot, else 'halted'
    when a latest check is not running, else 'ok'.
    """
    latest = latest_checks(feed_status, tables)
    per_slot = latest.groupBy("run_date", "run_hour").agg(
        F.count(F.lit(1)).alias("_present"),
        F.count_if(F.col("task_status") != RUNNING_STATUS).alias("_not_running"),
        F.max("latency_seconds").alias("max_latency"),
    )
    joined = slots.select("run_date", "run_hour").join(per_slot, ["run_date", "run_hour"], "left")
    missing = (F.lit(len(tables)) - F.coalesce("_present", F.lit(0))).cast("int")
    not_running = F.coalesce("_not_running", F.lit(0)).cast("int")
    status = F.when(missing > 0, "failed").when(not_running > 0, "halted").otherwise("ok")
    return joined.select(
        "run_date",
        "run_hour",
        slot_start("run_date", "run_hour").alias("slot_start"),
        missing.alias("missing_tables"),
        not_running.alias("not_running"),
        status.alias("status"),
        F.col("max_latency").cast("bigint").alias("max_latency"),
    )


def change_lag(changes: DataFrame, table_name: str, as_of: dt.datetime, late_after: int = 3600) -> DataFrame:
    """One row: last commit, worst landing lag, share of late changes, staleness.

    Only rows landed before ``as_of`` count; re-deliveries count once for the
    late share.  An empty feed gives nulls.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    rows = dedupe_changes(changes.where(F.col("landed_ts") < at).select("change_seq", "commit_ts", "landed_ts"))
    lag = whole_seconds_between("commit_ts", "landed_ts")
    agg = rows.agg(
        F.max("commit_ts").alias("last_commit_ts"),
        F.max(lag).alias("max_lag_seconds"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(lag > late_after).alias("_late"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        "last_commit_ts",
        F.col("max_lag_seconds").cast("bigint").alias("max_lag_seconds"),
        F.try_divide(F.col("_late").cast("double"), F.col("_n").cast("double")).alias("p_late"),
        whole_seconds_between(F.col("last_commit_ts"), at).cast("bigint").alias("stale_seconds"),
    )


def partition_readiness(listing: DataFrame, rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per bronze partition: objects, data objects, marker, availability, rows.

    ``partitions`` lists the (source_system, run_date) pairs to audit; a
    partition with nothing listed is reported as unavailable.
    """
    bronze = listing.where(F.col("layer") == "bronze")
    name = F.col("file_name")
    objs = bronze.groupBy("source_system", "run_date").agg(
        F.count(F.lit(1)).alias("_objects"),
        F.count_if((name != MARKER_NAME) & ~name.endswith(TEMP_SUFFIX)).alias("_data"),
        F.count_if(name == MARKER_NAME).alias("_markers"),
    )
    counts = rows.groupBy("source_system", "run_date").agg(F.count(F.lit(1)).alias("_rows"))
    j = partitions.join(objs, ["source_system", "run_date"], "left").join(counts, ["source_system", "run_date"], "left")
    objects = F.coalesce("_objects", F.lit(0)).cast("bigint")
    marker = F.coalesce(F.col("_markers") > 0, F.lit(False))
    return j.select(
        "source_system",
        "run_date",
        objects.alias("objects"),
        F.coalesce("_data", F.lit(0)).cast("bigint").alias("data_objects"),
        marker.alias("has_marker"),
        (objects > 0).alias("available"),
        marker.alias("complete"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
    )


def layer_file_audit(
    listing: DataFrame, layers: Sequence[str] = ("bronze", "silver", "gold"), by: Sequence[str] = ("source_system", "run_date")
) -> DataFrame:
    """Objects per layer for every partition with a bronze object; fails without silver.

    ``by`` names the columns that all audited layers are partitioned by.
    """
    counts = listing.groupBy(*by).agg(*[F.count_if(F.col("layer") == layer).alias(f"{layer}_objects") for layer in layers])
    return counts.where(F.col("bronze_objects") > 0).select(
        *by,
        *[F.col(f"{layer}_objects").cast("bigint").alias(f"{layer}_objects") for layer in layers],
        (F.col("silver_objects") > 0).alias("passed"),
    )
