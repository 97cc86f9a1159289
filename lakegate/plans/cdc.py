"""The gated change job: health, drift, staging, quality gate, upsert, summary.

Two ways to run it, with the same result:

* :func:`run_slice` runs one landing slice against a :class:`VersionedStore`,
  writing staging and new table versions and publishing all tables together;
  :func:`run_slices` runs many slices in order and resumes after a stop.
* :func:`slot_outcomes` and :func:`replay` compute the outcome of every slice
  and the final tables in one set-based pass.  A slice's outcome depends only
  on the feed checks, the catalog and its own changes, never on the
  production tables, and ordered delete-then-insert upserts reduce to "the
  last successful slice that staged a key wins" (see
  :func:`~lakegate.operators.merge.replay_upserts`).  This replaces hundreds
  of sequential table rewrites with a few shuffles.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from decimal import Decimal
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.operators.compaction import all_present, latest_per_key
from lakegate.operators.guards import drift_by_slot, feed_health, latest_checks, schema_drift
from lakegate.operators.merge import replay_upserts
from lakegate.operators.quality import first_failure, quality_gate
from lakegate.plans.store import VersionedStore
from lakegate.session import side_by_side
from lakegate.sources.tables import ChangeFeed, as_date, slice_rows
from lakegate.specs import CHANGE_ORDER, MERGED_TABLES, SLICE, MergedTable

log = logging.getLogger(__name__)


def stage_slice(changes: DataFrame, table: MergedTable, run_date, run_hour: int) -> DataFrame:
    """Staging batch of one slice: latest image per key, null-key rows kept."""
    return latest_per_key(slice_rows(changes, run_date, run_hour), table.keys).select(*table.columns)


def stage_slices(changes: DataFrame, table: MergedTable) -> DataFrame:
    """Staging batches of every slice at once, tagged with (run_date, run_hour)."""
    return latest_per_key(changes, table.keys, within=SLICE).select(*SLICE, *table.columns)


def one_slot(spark: SparkSession, run_date, run_hour: int) -> DataFrame:
    return spark.createDataFrame([(as_date(run_date), int(run_hour))], "run_date date, run_hour int")


def staged_all(feed: ChangeFeed, tables: Sequence[MergedTable] = MERGED_TABLES) -> dict[str, DataFrame]:
    return {t.name: stage_slices(feed.changes[t.name], t) for t in tables}


def landed_counts(changes: DataFrame) -> DataFrame:
    """Per slice, its distinct ``changes`` and those of the same hour one day ``earlier``."""
    counts = changes.groupBy(*SLICE).agg(F.count_distinct("change_seq").alias("changes"))
    before = counts.select(F.date_add("run_date", 1).alias("run_date"), "run_hour", F.col("changes").alias("earlier"))
    return counts.join(before, list(SLICE), "full")


def slot_outcomes(
    feed: ChangeFeed,
    slots: DataFrame,
    tables: Sequence[MergedTable] = MERGED_TABLES,
    staged: dict[str, DataFrame] | None = None,
    use_health: bool = True,
    with_counts: bool = False,
    max_delta: float | None = None,
    lenient_drift: bool = False,
) -> DataFrame:
    """Outcome of the change job for every slot of ``slots``.

    Columns: run_date, run_hour, status ('succeeded', 'failed', 'halted'),
    first_failure ('health', 'drift' or the first failing check's name),
    failed_table, and with ``with_counts`` the ``staged_<table>`` row counts
    (0 unless staged).  ``max_delta`` adds the row-count check to the gate (see
    :func:`landed_counts`).  ``lenient_drift`` lets tables without a known
    schema pass and lists them in the column ``unchecked``.
    """
    staged = staged if staged is not None else staged_all(feed, tables)
    names = [t.name for t in tables]
    slots = slots.select(*SLICE)
    out = slots
    if use_health:
        health = feed_health(feed.feed_status, slots, names).select(*SLICE, F.col("status").alias("_health"))
        out = out.join(health, list(SLICE), "left")
    else:
        out = out.withColumn("_health", F.lit("ok"))
    drift = drift_by_slot(feed.snapshots, slots, tables, lenient_drift).select(*SLICE, "drift_ok", "unchecked")
    landed = None if max_delta is None else {t.name: landed_counts(feed.changes[t.name]) for t in tables if t.checked}
    checks = quality_gate(staged, tables, SLICE, slots, landed, max_delta or 0.0)
    gate = first_failure(checks, SLICE)
    out = out.join(drift, list(SLICE), "left").join(gate, list(SLICE), "left")
    if with_counts:
        for t in tables:
            c = staged[t.name].groupBy(*SLICE).agg(F.count(F.lit(1)).alias(f"_n_{t.name}"))
            out = out.join(c, list(SLICE), "left")

    health_ok = F.col("_health") == "ok"
    drift_ok = F.coalesce(F.col("drift_ok"), F.lit(False))
    gate_ok = F.coalesce(F.col("failed_checks"), F.lit(0)) == 0
    status = (
        F.when(F.col("_health") == "failed", "failed")
        .when(~health_ok, "halted")
        .when(~drift_ok, "halted")
        .when(~gate_ok, "failed")
        .otherwise("succeeded")
    )
    first = F.when(~health_ok, "health").when(~drift_ok, "drift").when(~gate_ok, F.col("first_failed_check"))
    table = F.when(health_ok & drift_ok & ~gate_ok, F.col("first_failed_table"))
    staged_cols = [
        F.when(health_ok & drift_ok, F.coalesce(F.col(f"_n_{t.name}"), F.lit(0))).otherwise(0).cast("bigint").alias(f"staged_{t.name}")
        for t in tables
        if with_counts
    ]
    return out.select(
        *SLICE,
        status.alias("status"),
        first.cast("string").alias("first_failure"),
        table.cast("string").alias("failed_table"),
        *staged_cols,
        *(["unchecked"] if lenient_drift else []),
    )


def replay(
    feed: ChangeFeed,
    slots: DataFrame,
    tables: Sequence[MergedTable] = MERGED_TABLES,
    use_health: bool = True,
    with_counts: bool = False,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Final production tables after running every slot in order, and the outcomes.

    Only succeeded slots change the tables; each changes them by a
    delete-then-insert upsert of its staging batch.
    """
    staged = staged_all(feed, tables)
    outcomes = slot_outcomes(feed, slots, tables, staged, use_health, with_counts)
    return {t.name: table_after(feed, t, outcomes, staged[t.name]) for t in tables}, outcomes


def succeeded(outcomes: DataFrame) -> DataFrame:
    """The slices that changed the production tables."""
    return outcomes.where(F.col("status") == "succeeded").select(*SLICE)


def _in_order(production: DataFrame, staged: DataFrame, table: MergedTable) -> DataFrame:
    ordered = staged.select(F.struct(*SLICE).alias("_batch"), *table.columns)
    return replay_upserts(production, ordered, table.keys, "_batch")


def table_after(feed: ChangeFeed, table: MergedTable, outcomes: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """A production table after the upserts of every succeeded slot, in order."""
    staged = stage_slices(feed.changes[table.name], table) if staged is None else staged
    return _in_order(feed.production[table.name], staged.join(succeeded(outcomes), list(SLICE), "left_semi"), table)


def rows_after_slots(feed: ChangeFeed, table: MergedTable, outcomes: DataFrame) -> DataFrame:
    """Rows of a production table after every slot, without building its versions.

    The first upsert of a key replaces however many rows production had of it
    by one; later ones replace one by one.  Rows with a null key part are added.
    """
    production = feed.production[table.name]
    keyed, keys = all_present(table.keys), list(table.keys)
    staged = stage_slices(feed.changes[table.name], table).join(succeeded(outcomes), list(SLICE), "left_semi")
    first = staged.where(keyed).groupBy(*keys).agg(F.min(F.struct(*SLICE)).alias("slot"))
    had = production.where(keyed).groupBy(*keys).agg(F.count(F.lit(1)).alias("had"))
    grown = first.join(had, keys, "left").select("slot.*", (1 - F.coalesce("had", F.lit(0))).alias("n"))
    loose = staged.where(~keyed).select(*SLICE, F.lit(1).cast("bigint").alias("n"))
    at_start = production.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("date").alias("run_date"), F.lit(None).cast("int").alias("run_hour"), "n"
    )
    per_slot = grown.unionByName(loose).groupBy(*SLICE).agg(F.sum("n").alias("n"))
    steps = outcomes.select(*SLICE).join(per_slot, list(SLICE), "left").unionByName(at_start)
    # One row per slot, and one before all of them.
    so_far = F.sum("n").over(Window.orderBy(*[F.asc_nulls_first(c) for c in SLICE]))
    return steps.select(*SLICE, so_far.cast("bigint").alias("production_rows")).where("run_date is not null")


def judge_stopped(feed: ChangeFeed, outcomes: DataFrame, tables: Sequence[MergedTable] = MERGED_TABLES) -> DataFrame:
    """The slots that feed health or drift had stopped, with the ``status`` that the quality gate gives them."""
    stopped = outcomes.where(F.col("first_failure").isin("health", "drift")).select(*SLICE)
    gate = first_failure(quality_gate(staged_all(feed, tables), tables, SLICE, stopped), SLICE)
    return gate.select(*SLICE, F.when(F.col("failed_checks") == 0, "succeeded").otherwise("failed").alias("status"))


def catch_up(
    feed: ChangeFeed, outcomes: DataFrame, tables: Sequence[MergedTable] = MERGED_TABLES, verdict: DataFrame | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run the slots that feed health or drift had stopped, once those are cleared.

    ``outcomes`` are those of a replay.  Each stopped slot is staged and gated,
    and upserted on the tables as left so far, in ascending order.  A staged
    row stays out where a slot merged before had a later image of its key.
    Returns the final tables, and per slot and table the ``status``, rows
    ``merged`` and rows left out as ``older``.  ``verdict`` is that of
    :func:`judge_stopped`, if it is at hand.
    """
    verdict = judge_stopped(feed, outcomes, tables) if verdict is None else verdict
    final, reports = {}, []
    for t in tables:
        keyed, keys = all_present(t.keys), list(t.keys)
        images = latest_per_key(feed.changes[t.name], t.keys, within=SLICE)
        merged = images.where(keyed).join(succeeded(outcomes), list(SLICE), "left_semi")
        merged = merged.groupBy(*keys).agg(F.max(F.struct(*CHANGE_ORDER)).alias("merged"))
        late = images.join(succeeded(verdict), list(SLICE), "left_semi")
        # A key has at most one row per slot.
        before = Window.partitionBy(*keys).orderBy(*SLICE).rowsBetween(Window.unboundedPreceding, -1)
        own = late.where(keyed).withColumn("image", F.struct(*CHANGE_ORDER)).withColumn("caught_up", F.max("image").over(before))
        own = own.join(merged, keys, "left")
        older = F.coalesce(F.greatest("merged", "caught_up") > F.col("image"), F.lit(False))
        rows = own.select(*SLICE, *t.columns, older.alias("older")).unionByName(
            late.where(~keyed).select(*SLICE, *t.columns, F.lit(False).alias("older"))
        )
        final[t.name] = _in_order(table_after(feed, t, outcomes), rows.where(~F.col("older")), t)
        counts = rows.groupBy(*SLICE).agg(F.count_if(~F.col("older")).alias("merged"), F.count_if("older").alias("older"))
        reports.append(
            verdict.join(counts, list(SLICE), "left").fillna(0, ["merged", "older"]).withColumn("table_name", F.lit(t.name))
        )
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return final, report


def run_catch_up(
    store: VersionedStore, feed: ChangeFeed, slots: DataFrame, batch: str, tables: Sequence[MergedTable] = MERGED_TABLES
) -> DataFrame:
    """Replay ``slots``, run the stopped ones again, and publish all tables together with the report.

    Returns the report of :func:`catch_up`.  A run that was published under
    the same ``batch`` name is not repeated.
    """
    spark, done = store.spark, store.published_batch(batch)
    if done is None:
        outcomes, verdict, report = (f"{store.root}/_{name}/{uuid.uuid4().hex}" for name in ("outcomes", "verdicts", "reports"))
        # Written once, as every table and the report are built from them.
        slot_outcomes(feed, slots, tables).write.parquet(outcomes)
        judge_stopped(feed, spark.read.parquet(outcomes), tables).write.parquet(verdict)
        final, counts = catch_up(feed, spark.read.parquet(outcomes), tables, spark.read.parquet(verdict))
        counts.write.parquet(report)
        done = store.publish(final, batch, info={"report": report})
    return spark.read.parquet(done["info"]["report"])


def undo_day(
    store: VersionedStore, feed: ChangeFeed, outcomes: DataFrame, day, batch: str, tables: Sequence[MergedTable] = MERGED_TABLES
) -> DataFrame:
    """Take the merges of one landing day out of the published tables, and keep what other slots brought.

    ``outcomes`` are those of the replay that built the tables.  Only keys that
    no later slot merged again change: they get back the rows that they had
    before the day.  Rows with a null key part that the day added go.  All
    tables are published together.  Returns per table the rows taken ``out``
    and put ``back``; a day undone under the same ``batch`` is not undone again.
    """
    spark, done = store.spark, store.published_batch(batch)
    if done is not None:
        return spark.read.parquet(done["info"]["report"])
    of_day, folder = F.col("run_date") == F.lit(as_date(day)), f"{store.root}/_undone/{uuid.uuid4().hex}"
    ran = succeeded(outcomes)

    def undone(t: MergedTable) -> tuple[DataFrame, DataFrame]:
        keyed, keys, now = all_present(t.keys), list(t.keys), store.read(t.name).select(*t.columns)
        staged = stage_slices(feed.changes[t.name], t).join(ran, list(SLICE), "left_semi")
        last = staged.where(keyed).groupBy(*keys).agg(F.max("run_date").alias("run_date"))
        last.where(of_day).select(*keys).write.parquet(f"{folder}/{t.name}/keys")
        changed = spark.read.parquet(f"{folder}/{t.name}/keys")
        loose = staged.where(~keyed & of_day).select(*t.columns)
        before = _in_order(
            feed.production[t.name].join(changed, keys, "left_semi"), staged.where(~of_day).join(changed, keys, "left_semi"), t
        )
        before.select(*t.columns).write.parquet(f"{folder}/{t.name}/rows")
        back = spark.read.parquet(f"{folder}/{t.name}/rows")
        rest = now.where(keyed).join(changed, keys, "left_anti").select(*t.columns)
        # Rows without a whole key have no name, so equal ones are taken out one for one.
        final = rest.unionByName(now.where(~keyed).exceptAll(loose)).unionByName(back)
        out = now.join(changed, keys, "left_semi").select(F.lit(1).alias("out")).unionByName(loose.select(F.lit(1).alias("out")))
        counts = out.agg(F.count(F.lit(1)).alias("out")).join(back.agg(F.count(F.lit(1)).alias("back")))
        return final, counts.select(F.lit(t.name).alias("table_name"), "out", "back")

    final, counts = zip(*side_by_side(undone, tables), strict=True)
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    report.write.parquet(f"{folder}/report")
    store.publish({t.name: df for t, df in zip(tables, final, strict=True)}, batch, info={"report": f"{folder}/report"})
    return spark.read.parquet(f"{folder}/report")


@dataclass
class SliceResult:
    """What one run of the change job did."""

    run_date: dt.date
    run_hour: int
    status: str
    first_failure: str | None = None
    failed_table: str | None = None
    staged_rows: dict[str, int] = field(default_factory=dict)
    production_rows: dict[str, int] = field(default_factory=dict)
    gate: list[dict] = field(default_factory=list)
    drift: list[dict] = field(default_factory=list)
    latency: dict[str, int | None] = field(default_factory=dict)
    already_published: bool = False

    def table_rows(self, tables: Sequence[MergedTable] = MERGED_TABLES) -> list[tuple]:
        return [
            (t.name, self.status, int(self.staged_rows.get(t.name, 0)), int(self.production_rows[t.name])) for t in tables
        ]


def _json_ready(v):
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, Decimal):
        return str(v)
    return v


def write_report(store: VersionedStore, res: SliceResult) -> None:
    """Keep the slice's outcome, gate checks and drift lists as JSON in the store."""
    report = {
        "run_date": res.run_date.isoformat(),
        "run_hour": res.run_hour,
        "status": res.status,
        "first_failure": res.first_failure,
        "failed_table": res.failed_table,
        "staged_rows": res.staged_rows,
        "latency_seconds": res.latency,
        "gate": [{k: _json_ready(v) for k, v in r.items()} for r in res.gate],
        "drift": [{k: _json_ready(v) for k, v in r.items()} for r in res.drift],
    }
    name = f"{batch_name(res.run_date, res.run_hour)}.json"
    store.fs.write_text(f"{store.root}/_reports/{name}", json.dumps(report, sort_keys=True))


def batch_name(run_date, run_hour: int) -> str:
    """How a landing slice is named where it is published."""
    return f"{as_date(run_date).isoformat()}_{int(run_hour):02d}"


def run_slice(
    spark: SparkSession,
    feed: ChangeFeed,
    store: VersionedStore,
    run_date,
    run_hour: int,
    tables: Sequence[MergedTable] = MERGED_TABLES,
    use_health: bool = True,
    max_delta: float | None = None,
    lenient_drift: bool = False,
) -> SliceResult:
    """Run the change job for one landing slice against ``store``.

    Health and drift problems stop the run before staging; a failed gate
    stops it before any table changes.  On success every table gets a new
    version and all are published with one manifest.  A slice that was
    already published is not applied again.  ``max_delta`` and
    ``lenient_drift`` are those of :func:`slot_outcomes`.
    """
    names = [t.name for t in tables]
    d, h = as_date(run_date), int(run_hour)
    batch = batch_name(d, h)
    res = SliceResult(run_date=d, run_hour=h, status="succeeded")

    def finish() -> SliceResult:
        for t in tables:
            res.production_rows[t.name] = store.rows(t.name)
        if not res.already_published:
            write_report(store, res)
        return res

    done = store.published_batch(batch)
    if done is not None:
        res.already_published = True
        res.staged_rows = done["info"]["staged"]
        return finish()

    slot = one_slot(spark, d, h)
    checks = {r["table_name"]: r for r in latest_checks(feed.feed_status.where(
        (F.to_date("checked_at") == F.lit(d))), names).where(F.col("run_hour") == h).collect()}
    res.latency = {n: (checks[n]["latency_seconds"] if n in checks else None) for n in names}
    if use_health:
        if any(n not in checks for n in names):
            res.status, res.first_failure = "failed", "health"
            return finish()
        if any(checks[n]["task_status"] != "running" for n in names):
            res.status, res.first_failure = "halted", "health"
            return finish()

    verdict = drift_by_slot(feed.snapshots, slot, tables, lenient_drift).collect()[0]
    for name in verdict["unchecked"]:
        log.warning("%s: no known schema of %s to compare with", batch, name)
    if verdict["snapshot_id"] is not None:
        report = schema_drift(feed.snapshots.where(F.col("snapshot_id") == verdict["snapshot_id"]), tables)
        res.drift = [r.asDict() for r in report.collect()]
    if not verdict["drift_ok"]:
        res.status, res.first_failure = "halted", "drift"
        return finish()

    def stage(t: MergedTable) -> DataFrame:
        path = f"{store.root}/_staging/{t.name}"
        stage_slice(feed.changes[t.name], t, d, h).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    staged = dict(zip(names, side_by_side(stage, tables), strict=True))
    slices = {n: df.withColumns({"run_date": F.lit(d), "run_hour": F.lit(h)}) for n, df in staged.items()}
    landed = None
    if max_delta is not None:
        near = (F.col("run_hour") == h) & F.col("run_date").isin(d, d - dt.timedelta(days=1))
        landed = {t.name: landed_counts(feed.changes[t.name].where(near)) for t in tables if t.checked}
    gate = quality_gate(slices, tables, SLICE, slot, landed, max_delta or 0.0).drop(*SLICE).orderBy("check_order").collect()
    res.gate = [r.asDict() for r in gate]
    res.staged_rows = {n: staged[n].count() for n in names}
    failing = [r for r in gate if not r["passed"]]
    if failing:
        res.status, res.first_failure, res.failed_table = "failed", failing[0]["check_name"], failing[0]["table_name"]
        return finish()

    store.publish_upserts(staged, {t.name: t.keys for t in tables}, batch, info={"staged": res.staged_rows})
    return finish()


def run_slices(
    spark: SparkSession,
    feed: ChangeFeed,
    store: VersionedStore,
    slots: Sequence[tuple],
    tables: Sequence[MergedTable] = MERGED_TABLES,
    use_health: bool = True,
    max_delta: float | None = None,
    lenient_drift: bool = False,
) -> list[dict]:
    """Run slices in ascending order, each on the tables the previous one left.

    Every decided slice leaves an outcome record, so a restart resumes at
    the first slice without one; a published slice is never applied twice.
    """
    outcomes_dir = f"{store.root}/_outcomes"
    results = []
    for d, h in sorted((as_date(d), int(h)) for d, h in slots):
        name = f"{d.isoformat()}_{h:02d}.json"
        if name in store.fs.list(outcomes_dir):
            results.append(json.loads(store.fs.read_text(f"{outcomes_dir}/{name}")))
            continue
        r = run_slice(spark, feed, store, d, h, tables, use_health, max_delta, lenient_drift)
        record = {
            "run_date": d.isoformat(),
            "run_hour": h,
            "status": r.status,
            "first_failure": r.first_failure,
            "failed_table": r.failed_table,
        }
        store.fs.write_text(f"{outcomes_dir}/{name}", json.dumps(record))
        results.append(record)
    return results
