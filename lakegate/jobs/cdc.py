"""Change-data jobs over a table folder: staging, gate, upserts, replays and feed reports.

The folder holds the landed change tables (cdc_events, cdc_profiles,
cdc_subscriptions), the production tables before the window (prod_events,
prod_profiles, prod_subscriptions), replication checks (feed_status) and
catalog snapshots (schema_snapshots).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.functions.time import slot_calendar, slot_start
from lakegate.operators.anomalies import flag_anomalies
from lakegate.operators.compaction import all_present, dedupe_changes, latest_per_key
from lakegate.operators.compare import row_differences
from lakegate.operators.guards import change_lag, feed_health as feed_health_op
from lakegate.operators.guards import frame_drift, latest_checks
from lakegate.operators.guards import schema_drift as schema_drift_op
from lakegate.operators.merge import append_rows, delete_matching, upsert
from lakegate.operators.quality import quality_gate as quality_gate_op
from lakegate.operators.quality import MAX_DELTA
from lakegate.plans.cdc import (
    batch_name,
    log,
    replay,
    rows_after_slots,
    run_catch_up,
    run_slice,
    slot_outcomes,
    stage_slice,
    stage_slices,
    table_after,
    undo_day,
)
from lakegate.plans.store import VersionedStore
from lakegate.session import work_folder
from lakegate.sources.tables import as_date, load_feed
from lakegate.specs import (
    CUSTOMER_EVENTS,
    CUSTOMER_PROFILE,
    MERGED_TABLES,
    SLICE,
    SUBSCRIPTION_CHANGES,
    MergedTable,
)

# Time span of the feed: 60 days of four-hour slots.
FIRST_DAY = dt.date(2025, 6, 1)
DAYS = 60
# Day whose merges are undone when no other is given.
BAD_DAY = dt.date(2025, 6, 27)
# Slice used when a job is run without one.
DEFAULT_SLICE = (dt.date(2025, 6, 8), 12)


def _slots(spark: SparkSession, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    return slot_calendar(spark, first_day, days)


# --- staging ---------------------------------------------------------------


def _stage(spark, root, table: MergedTable, run_date, run_hour) -> DataFrame:
    feed = load_feed(spark, root)
    return stage_slice(feed.changes[table.name], table, run_date, run_hour)


def stage_events(spark: SparkSession, root: str, run_date=DEFAULT_SLICE[0], run_hour: int = DEFAULT_SLICE[1]) -> DataFrame:
    """customer_events staging batch of one landing slice."""
    return _stage(spark, root, CUSTOMER_EVENTS, run_date, run_hour)


def stage_profiles(spark: SparkSession, root: str, run_date=DEFAULT_SLICE[0], run_hour: int = DEFAULT_SLICE[1]) -> DataFrame:
    """customer_profile staging batch of one landing slice."""
    return _stage(spark, root, CUSTOMER_PROFILE, run_date, run_hour)


def stage_subscriptions(spark: SparkSession, root: str, run_date=DEFAULT_SLICE[0], run_hour: int = DEFAULT_SLICE[1]) -> DataFrame:
    """subscription_changes staging batch of one landing slice."""
    return _stage(spark, root, SUBSCRIPTION_CHANGES, run_date, run_hour)


def quality_gate(spark: SparkSession, root: str, run_date=DEFAULT_SLICE[0], run_hour: int = DEFAULT_SLICE[1]) -> DataFrame:
    """All nine gate checks of one slice's staging batches, in evaluation order."""
    feed = load_feed(spark, root)
    staged = {t.name: stage_slice(feed.changes[t.name], t, run_date, run_hour) for t in MERGED_TABLES if t.checked}
    return quality_gate_op(staged, MERGED_TABLES)


# --- upserts ---------------------------------------------------------------


def _published_upsert(spark, root, table: MergedTable, run_date, run_hour) -> DataFrame:
    feed = load_feed(spark, root)
    store = VersionedStore(spark, work_folder(spark, f"upsert-{table.name}"))
    store.initialise({table.name: feed.production_paths[table.name]})
    staged = stage_slice(feed.changes[table.name], table, run_date, run_hour)
    store.publish_upserts({table.name: staged}, {table.name: table.keys}, batch_name(run_date, run_hour))
    return store.read(table.name)


def upsert_events(spark: SparkSession, root: str, run_date=DEFAULT_SLICE[0], run_hour: int = DEFAULT_SLICE[1]) -> DataFrame:
    """Production events after a delete-then-insert upsert of one slice, published as a new version."""
    return _published_upsert(spark, root, CUSTOMER_EVENTS, run_date, run_hour)


def upsert_profiles(spark: SparkSession, root: str, run_date=DEFAULT_SLICE[0], run_hour: int = DEFAULT_SLICE[1]) -> DataFrame:
    """Production profiles after a delete-then-insert upsert of one slice."""
    return _published_upsert(spark, root, CUSTOMER_PROFILE, run_date, run_hour)


def upsert_subscriptions(spark: SparkSession, root: str, run_date=DEFAULT_SLICE[0], run_hour: int = DEFAULT_SLICE[1]) -> DataFrame:
    """Production subscriptions after an unchecked upsert of one slice."""
    return _published_upsert(spark, root, SUBSCRIPTION_CHANGES, run_date, run_hour)


def delete_matching_events(spark: SparkSession, root: str, run_date=DEFAULT_SLICE[0], run_hour: int = DEFAULT_SLICE[1]) -> DataFrame:
    """Production events left after removing rows whose whole key is staged."""
    feed = load_feed(spark, root)
    staged = stage_slice(feed.changes["customer_events"], CUSTOMER_EVENTS, run_date, run_hour)
    return delete_matching(feed.production["customer_events"], staged, CUSTOMER_EVENTS.keys)


def append_staged_events(spark: SparkSession, root: str, run_date=DEFAULT_SLICE[0], run_hour: int = DEFAULT_SLICE[1]) -> DataFrame:
    """Every production event row followed by every staged row, repeats kept."""
    feed = load_feed(spark, root)
    staged = stage_slice(feed.changes["customer_events"], CUSTOMER_EVENTS, run_date, run_hour)
    return append_rows(feed.production["customer_events"], staged)


def merge_summary(spark: SparkSession, root: str, run_date=DEFAULT_SLICE[0], run_hour: int = DEFAULT_SLICE[1]) -> DataFrame:
    """Per merged table after an ungated upsert of one slice: staged rows, total rows, feed latency."""
    feed = load_feed(spark, root)
    d = dt.date.fromisoformat(str(run_date))
    checks = latest_checks(feed.feed_status.where(F.to_date("checked_at") == F.lit(d)), [t.name for t in MERGED_TABLES])
    checks = checks.where(F.col("run_hour") == int(run_hour)).select("table_name", F.col("latency_seconds").cast("bigint"))
    parts = []
    for t in MERGED_TABLES:
        staged = stage_slice(feed.changes[t.name], t, d, run_hour)
        new = upsert(feed.production[t.name], staged, t.keys)
        staged_n = staged.agg(F.count(F.lit(1)).alias("staged_rows")).withColumn("table_name", F.lit(t.name))
        new_n = new.agg(F.count(F.lit(1)).alias("production_rows")).withColumn("table_name", F.lit(t.name))
        parts.append(staged_n.join(new_n, "table_name"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.join(checks, "table_name", "left").select("table_name", "staged_rows", "production_rows", "latency_seconds")


# --- the change job --------------------------------------------------------


def cdc_batch_run(spark: SparkSession, root: str, run_date=DEFAULT_SLICE[0], run_hour: int = DEFAULT_SLICE[1]) -> DataFrame:
    """Run the four-hourly change job for one slice on the given production tables."""
    feed = load_feed(spark, root)
    store = VersionedStore(spark, work_folder(spark, "cdc-batch"))
    store.initialise(feed.production_paths)
    result = run_slice(spark, feed, store, run_date, run_hour)
    return spark.createDataFrame(
        result.table_rows(), "table_name string, status string, staged_rows bigint, production_rows bigint"
    )


def cdc_slice_changes(spark: SparkSession, root: str, run_date=DEFAULT_SLICE[0], run_hour: int = DEFAULT_SLICE[1]) -> DataFrame:
    """Keys whose production rows really differ after the change job ran for one slice.

    An upsert replaces every staged key's rows, mostly by others and sometimes
    by equal ones; only the former are here.  ``change`` is 'added',
    'replaced' or 'removed', and rows that both versions hold are not counted.
    """
    feed = load_feed(spark, root)
    store = VersionedStore(spark, work_folder(spark, "slice-changes"))
    store.initialise(feed.production_paths)
    before = store.latest()
    run_slice(spark, feed, store, run_date, run_hour)

    def changed(t: MergedTable) -> DataFrame:
        rows = row_differences(store.read(t.name, before).select(*t.columns), store.read(t.name), t.keys)
        item = F.col(t.keys[1]) if len(t.keys) > 1 else F.lit(None)
        by_key = rows.groupBy("customer_id", item.cast("bigint").alias("item_id"))
        return by_key.agg(F.sum("removed").alias("rows_removed"), F.sum("added").alias("rows_added")).select(
            F.lit(t.name).alias("table_name"),
            "customer_id",
            "item_id",
            F.when(F.col("rows_removed") == 0, "added").when(F.col("rows_added") == 0, "removed").otherwise("replaced").alias("change"),
            "rows_removed",
            "rows_added",
        )

    return reduce(DataFrame.unionByName, map(changed, MERGED_TABLES))


def cdc_replay_outcomes(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Outcome and first failing check of the change job for every slot, in order."""
    feed = load_feed(spark, root)
    out = slot_outcomes(feed, _slots(spark, first_day, days))
    return out.select("run_date", "run_hour", "status", "first_failure", "failed_table")


def _replayed(spark, root, name, first_day, days) -> DataFrame:
    feed = load_feed(spark, root)
    final, _ = replay(feed, _slots(spark, first_day, days))
    return final[name]


def cdc_replay_events(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """customer_events after every slot ran through the gated change job in order."""
    return _replayed(spark, root, "customer_events", first_day, days)


def cdc_replay_profiles(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """customer_profile after every slot ran through the gated change job in order."""
    return _replayed(spark, root, "customer_profile", first_day, days)


def cdc_replay_subscriptions(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """subscription_changes after every slot ran through the gated change job in order."""
    return _replayed(spark, root, "subscription_changes", first_day, days)


def _decided(spark: SparkSession, outcomes: DataFrame) -> DataFrame:
    """Outcomes written once, as several tables are built from them: one row per slot."""
    path = f"{work_folder(spark, 'outcomes')}/outcomes"
    outcomes.write.parquet(path)
    return spark.read.parquet(path)


def cdc_full_gate_replay(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """The ordered replay with the row-count check in its gate and unknown schemas let through.

    One row per slot and merged table: the slot's outcome, whether the table's
    schema was unchecked, and the rows of its production table afterwards.
    """
    feed = load_feed(spark, root)
    outcomes = slot_outcomes(feed, _slots(spark, first_day, days), max_delta=MAX_DELTA, lenient_drift=True)
    outcomes = _decided(spark, outcomes)
    for r in outcomes.where(F.size("unchecked") > 0).orderBy(*SLICE).collect():
        log.warning("%s: no known schema of %s to compare with", batch_name(*r[:2]), ", ".join(r["unchecked"]))
    parts = [
        outcomes.join(rows_after_slots(feed, t, outcomes), list(SLICE)).select(
            *SLICE,
            F.lit(t.name).alias("table_name"),
            "status",
            "first_failure",
            "failed_table",
            F.array_contains("unchecked", t.name).alias("unchecked"),
            "production_rows",
        )
        for t in MERGED_TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cdc_catch_up_run(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """customer_events after the replay and a catch-up of the slots that feed health or drift had stopped."""
    feed = load_feed(spark, root)
    store = VersionedStore(spark, work_folder(spark, "catch-up"))
    store.initialise(feed.production_paths)
    run_catch_up(store, feed, _slots(spark, first_day, days), "catch-up")
    return store.read("customer_events")


def cdc_day_undo(spark: SparkSession, root: str, day=BAD_DAY, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """customer_events after the replay, with one day's merges taken back out of production."""
    feed = load_feed(spark, root)
    store = VersionedStore(spark, work_folder(spark, "day-undo"))
    store.initialise(feed.production_paths)
    outcomes = _decided(spark, slot_outcomes(feed, _slots(spark, first_day, days)))
    store.publish({t.name: table_after(feed, t, outcomes) for t in MERGED_TABLES}, "replay")
    undo_day(store, feed, outcomes, day, f"undo-{as_date(day)}")
    return store.read("customer_events")


def production_log_reconcile(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Keys whose latest landed change production does not hold after the replay, and what kept it out."""
    feed = load_feed(spark, root)
    outcomes = _decided(spark, slot_outcomes(feed, _slots(spark, first_day, days)))
    reasons = outcomes.select(*SLICE, F.when(F.col("status") == "succeeded", "overwritten").otherwise(F.col("status")).alias("cause"))

    def build(t, changes):
        latest = latest_per_key(changes.where(all_present(t.keys)), t.keys)
        held = table_after(feed, t, outcomes).where(all_present(t.keys)).groupBy(*t.keys)
        held = held.agg(F.count(F.lit(1)).alias("held"), F.max(F.struct(*t.columns)).alias("row"))
        both = latest.join(held, list(t.keys), "left").join(reasons, list(SLICE), "left")
        same = (F.col("held") == 1) & F.struct(*t.columns).eqNullSafe(F.col("row"))
        return both.where(~F.coalesce(same, F.lit(False))).select(
            "change_seq",
            "customer_id",
            (F.col(t.keys[1]) if len(t.keys) > 1 else F.lit(None)).cast("bigint").alias("item_id"),
            F.when(F.col("held").isNull(), "missing").otherwise("stale").alias("state"),
            *SLICE,
            F.coalesce("cause", F.lit("not_run")).alias("cause"),
        )

    return _per_table(feed, build).select("table_name", "change_seq", "customer_id", "item_id", "state", *SLICE, "cause")


# --- guards ----------------------------------------------------------------


def feed_health(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Per slot, whether replication checks allow the slice to be processed."""
    feed = load_feed(spark, root)
    out = feed_health_op(feed.feed_status, _slots(spark, first_day, days), [t.name for t in MERGED_TABLES])
    return out.select("slot_start", "missing_tables", "not_running", "status", "max_latency")


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog snapshot and merged table: column names added and removed."""
    feed = load_feed(spark, root)
    return schema_drift_op(feed.snapshots, MERGED_TABLES)


def landed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of the landed change tables' own schemas against the contracts."""
    feed = load_feed(spark, root)
    return frame_drift(spark, feed.changes, MERGED_TABLES)


def change_lag_by_table(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2025, 7, 31)) -> DataFrame:
    """Last commit, worst landing lag, late share and staleness per change table."""
    feed = load_feed(spark, root)
    parts = [change_lag(feed.changes[t.name], t.name, as_of) for t in MERGED_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- per-slice feed reports ------------------------------------------------


def _per_table(feed, build) -> DataFrame:
    parts = [build(t, feed.changes[t.name]).withColumn("table_name", F.lit(t.name)) for t in MERGED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_delta(spark: SparkSession, root: str, max_change: float = 0.5, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Per table and slot: distinct changes landed, the previous slot's, and the swing."""
    feed = load_feed(spark, root)
    slots = _slots(spark, first_day, days).select(*SLICE)

    def build(t, changes):
        counts = changes.groupBy(*SLICE).agg(F.count_distinct("change_seq").alias("changes"))
        return slots.join(counts, list(SLICE), "left").select(*SLICE, F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"))

    counts = _per_table(feed, build)
    # One window partition per table, ordered over the slot calendar.
    w = Window.partitionBy("table_name").orderBy(*SLICE)
    prev = F.lag("changes").over(w)
    out = counts.withColumn("previous", prev)
    ratio = F.when(F.col("previous") > 0, (F.col("changes") - F.col("previous")).cast("double") / F.col("previous"))
    passed = ~((F.col("changes") == 0) | (ratio.isNotNull() & (F.abs(ratio) > F.lit(max_change))))
    return out.select(
        "table_name", *SLICE, "changes", F.col("previous").cast("bigint"), ratio.alias("delta_ratio"), passed.alias("passed")
    )


def empty_batches(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Every (table, slot) in which a merged table received no landed change."""
    feed = load_feed(spark, root)
    slots = _slots(spark, first_day, days).select(*SLICE)
    return _per_table(feed, lambda t, ch: slots.join(ch.select(*SLICE).distinct(), list(SLICE), "left_anti")).select(
        "table_name", *SLICE
    )


def null_rates_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """Null rate of every gate-checked column in every slice's non-empty staging batch."""
    feed = load_feed(spark, root)
    parts = []
    for t in MERGED_TABLES:
        if not t.checked:
            continue
        staged = stage_slices(feed.changes[t.name], t)
        agg = staged.groupBy(*SLICE).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(t.null_checked)],
        )
        cols = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(t.null_checked)])
        )
        per = agg.select(*SLICE, "rows", cols.alias("c")).select(*SLICE, "c.column_name", "rows", "c.nulls")
        rate = F.col("nulls").cast("double") / F.col("rows").cast("double")
        parts.append(
            per.select(
                F.lit(t.name).alias("table_name"),
                *SLICE,
                "column_name",
                F.col("rows").cast("bigint"),
                F.col("nulls").cast("bigint"),
                rate.alias("null_rate"),
                (rate <= F.lit(t.null_threshold)).alias("passed"),
            )
        )
    return parts[0].unionByName(parts[1])


def duplicate_keys_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """Per table and slice, as landed: distinct changes, repeated keys and surplus rows."""
    feed = load_feed(spark, root)

    def build(t, changes):
        per_key = dedupe_changes(changes, SLICE).groupBy(*SLICE, *t.keys).agg(F.count(F.lit(1)).alias("_n"))
        agg = per_key.groupBy(*SLICE).agg(
            F.sum("_n").alias("changes"), F.count_if(F.col("_n") > 1).alias("duplicated_keys"), F.count(F.lit(1)).alias("_k")
        )
        return agg.select(
            *SLICE,
            F.col("changes").cast("bigint"),
            F.col("duplicated_keys").cast("bigint"),
            (F.col("changes") - F.col("_k")).cast("bigint").alias("surplus_rows"),
        )

    return _per_table(feed, build).select("table_name", *SLICE, "changes", "duplicated_keys", "surplus_rows")


def feed_anomalies(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS, late_seconds: int = 3600) -> DataFrame:
    """Per table and slot, how many changes landed, how many late and with nulls, and whether that is out of the ordinary."""
    feed = load_feed(spark, root)
    slots = _slots(spark, first_day, days).select(*SLICE)

    def build(t, changes):
        late = F.unix_micros(F.col("landed_ts").cast("timestamp")) - F.unix_micros(F.col("commit_ts").cast("timestamp")) > late_seconds * 1_000_000
        missing = F.exists(F.array(*[F.col(c).isNull() for c in changes.columns]), lambda x: x)
        # A change that is delivered again counts once.
        once = changes.groupBy(*SLICE, "change_seq").agg(F.max(late).alias("late"), F.max(missing).alias("missing"))
        counts = once.groupBy(*SLICE).agg(
            F.count(F.lit(1)).alias("n"), F.count_if("late").alias("late"), F.count_if("missing").alias("missing")
        )
        metrics = {"changes": F.coalesce("n", F.lit(0)).cast("double"), "late_share": F.col("late") / F.col("n"), "null_share": F.col("missing") / F.col("n")}
        each = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics.items()]))
        return slots.join(counts, list(SLICE), "left").select(*SLICE, each.alias("m")).select(*SLICE, "m.*")

    least = F.when(F.col("metric") == "changes", 1.0).otherwise(0.01)
    out = flag_anomalies(_per_table(feed, build), ["table_name", "metric", "run_hour"], least)
    return out.select("table_name", *SLICE, "metric", "value", "baseline", "spread", "flagged")


def slice_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per table and slice: rows landed, re-deliveries, keys, null-key changes, carried-in changes."""
    feed = load_feed(spark, root)

    def build(t, changes):
        keyed = all_present(t.keys)
        per_change = changes.groupBy(*SLICE, "change_seq").agg(
            F.count(F.lit(1)).alias("_copies"),
            F.first(F.when(keyed, F.struct(*t.keys)), ignorenulls=True).alias("_key"),
            F.max((~keyed).cast("int")).alias("_null_key"),
            F.min("commit_ts").alias("_commit"),
        )
        agg = per_change.groupBy(*SLICE).agg(
            F.sum("_copies").alias("landed_rows"),
            F.count(F.lit(1)).alias("_changes"),
            F.count_distinct("_key").alias("keys"),
            F.sum("_null_key").alias("null_key_changes"),
            F.count_if(F.col("_commit") < slot_start("run_date", "run_hour")).alias("carried_in"),
        )
        return agg.select(
            *SLICE,
            F.col("landed_rows").cast("bigint"),
            (F.col("landed_rows") - F.col("_changes")).cast("bigint").alias("redelivered"),
            F.col("keys").cast("bigint"),
            F.col("null_key_changes").cast("bigint"),
            F.col("carried_in").cast("bigint"),
        )

    return _per_table(feed, build).select(
        "table_name", *SLICE, "landed_rows", "redelivered", "keys", "null_key_changes", "carried_in"
    )
