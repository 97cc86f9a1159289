"""Structured Streaming over landed change files.

Every query reads landed files with a declared schema, keeps its progress in
a checkpoint folder, and is run with ``trigger(availableNow=True)`` so a
scheduled run drains what has landed and stops; a restart re-reads nothing.

Results that are updated over time (aggregates) are written as an update
log: each micro-batch writes its changed rows under ``batch_id=<n>``
(overwritten if the batch is retried), and readers keep the newest row per
key.  De-duplicated changes are a table partitioned by commit date, and hourly
and lag statistics are computed from it per day.  The gate and the gated apply
work on whole landing slices (:class:`WholeSlices`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.time import slot_hour, slot_order, slot_start, whole_seconds_between
from lakegate.plans.cdc import batch_name, slot_outcomes, stage_slices, staged_all
from lakegate.operators.quality import first_failure, quality_gate
from lakegate.plans.store import Fs, VersionedStore
from lakegate.sources.tables import ChangeFeed
from lakegate.specs import CHANGE_LOG_COLUMNS, MERGED_TABLES, SLICE, MergedTable


def watch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A file stream over a landing folder (or a one-file glob) with a declared schema."""
    return spark.readStream.schema(schema).parquet(path)


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a file source can watch a single-file table."""
    base, dot, ext = path.rpartition(".")
    if not base:
        base, dot, ext = path, "", ""
    return f"{base[:-1]}[{base[-1]}]{dot}{ext}"


def run_until_drained(writer, checkpoint: str) -> None:
    """Start a query with an available-now trigger and wait until it has drained the input."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def envelope(streams: dict[str, DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """The change streams of several tables as one stream, tagged with ``table_name``."""
    out = None
    for name, df in streams.items():
        tagged = df.withColumn("table_name", F.lit(name))
        if columns is not None:
            tagged = tagged.select("table_name", *columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


class UpdateLog:
    """Rows updated per micro-batch, compacted to the newest row per key on read."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int | str) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        if not Fs(spark).exists(self.path):
            return None
        log = spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in keys and c != "batch_id"]
        newest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_n"))
        return newest.select(*keys, *[F.col(f"_n.{c}").alias(c) for c in values])


class ChangeAppender:
    """foreachBatch sink keeping each change once, in a table partitioned by commit date.

    Copies of a change share its commit time, so a batch is compared with the
    commit dates that it touches only, however late it lands.  The table is
    the state: nothing is kept in the stream's state store, a change is never
    too old to be kept, and a retried batch adds nothing.  ``then`` gets the
    table and the batch after each append, for results that build on it.
    """

    def __init__(self, spark: SparkSession, path: str, then: Callable[[DataFrame, DataFrame], None] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.then = then

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keys = ["table_name", "change_seq"] if "table_name" in batch.columns else ["change_seq"]
        day = F.coalesce(F.to_date("commit_ts"), F.lit("1970-01-01").cast("date"))
        rows = batch.dropDuplicates(keys).withColumn("commit_date", day)
        schema = rows.schema
        if Fs(self.spark).exists(self.path):
            days = [r[0] for r in rows.select("commit_date").distinct().collect()]
            known = self.spark.read.schema(schema).parquet(self.path).where(F.col("commit_date").isin(days))
            rows = rows.join(known.select("commit_date", *keys), ["commit_date", *keys], "left_anti")
        rows.hint("rebalance", "commit_date").write.mode("append").partitionBy("commit_date").parquet(self.path)
        if self.then:
            self.then(self.spark.read.schema(schema).parquet(self.path), batch)

    def read(self, schema: str) -> DataFrame:
        """The changes kept so far."""
        return self.spark.read.schema(schema).parquet(self.path).drop("commit_date")


class DailyResult:
    """A result kept per day: the days that a batch touches are computed anew and replaced."""

    def __init__(self, spark: SparkSession, path: str, compute: Callable[[DataFrame], DataFrame], source: str, day: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compute = compute
        self.source = source
        self.day = day

    def __call__(self, changes: DataFrame, batch: DataFrame) -> None:
        of_row = F.to_date(self.source)
        days = [r[0] for r in batch.select(of_row).distinct().collect()]
        touched = of_row.isin([d for d in days if d is not None])
        if "commit_date" in changes.columns and self.source == "commit_ts":
            touched &= F.col("commit_date").isin(days)
        rows = self.compute(changes.where(touched)).withColumn("day", F.to_date(self.day))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("day")


def event_type_counts(events: DataFrame) -> DataFrame:
    """Per commit hour and normalised event type: changes and distinct customers."""
    return events.groupBy(
        F.date_trunc("hour", "commit_ts").cast("timestamp_ntz").alias("hour"),
        F.lower(F.regexp_replace("event_type", r"^\s+|\s+$", "")).alias("event_type"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"), F.count_distinct("customer_id").cast("bigint").alias("customers")
    )


def slice_landing_stats(changes: DataFrame) -> DataFrame:
    """Per table and landing slice: changes, largest lag, late changes, last commit."""
    commit_slot = slot_start(F.to_date("commit_ts"), slot_hour("commit_ts"))
    landed_slot = slot_start(F.to_date("landed_ts"), slot_hour("landed_ts"))
    return changes.groupBy("table_name", *SLICE).agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.max(whole_seconds_between("commit_ts", "landed_ts")).cast("bigint").alias("max_lag_seconds"),
        F.count_if(commit_slot < landed_slot).cast("bigint").alias("late_changes"),
        F.max("commit_ts").alias("last_commit_ts"),
    )


def _split(rows: DataFrame, tables: Sequence[MergedTable]) -> dict[str, DataFrame]:
    """Rows of an enveloped stream per table, in the landed change-table layout."""
    out = {}
    for t in tables:
        cols = ["change_seq", *t.columns, *[c for c in CHANGE_LOG_COLUMNS if c != "change_seq"]]
        out[t.name] = rows.where(F.col("table_name") == t.name).select(*cols)
    return out


class WholeSlices:
    """foreachBatch sink that keeps landed rows by slice and judges every slice whole.

    Tables may land at different times, so a micro-batch can hold part of a
    slice.  A table's files land slice by slice; a slice is therefore complete
    once every table has landed a row of a later one.  The last slices, which
    no later one follows, are complete when the landing window ends:
    ``close`` judges them.

    A slice that holds more changes than when it was judged, because some
    landed late or the window was closed too early, is judged again.  So the
    results are those of all that has landed, in whatever order it came.

    ``landed`` keeps the rows, in folders by landing day, and belongs to the results:
    it stays when a new checkpoint reads all files again, which changes nothing.
    Subclasses remember how many changes each judged slice had.
    """

    def __init__(self, spark: SparkSession, landed: str, tables: Sequence[MergedTable]):
        self.spark = spark
        self.landed = landed.rstrip("/")
        self.tables = list(tables)

    def judged(self) -> DataFrame | None:
        """Every slice judged so far, with the number of changes it ``landed`` with."""
        raise NotImplementedError

    def judge(self, slots: Sequence[tuple]) -> None:
        """Judge some slices, in ascending order, for the first time or again."""
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.landed}/batch={batch_id}"
        batch.hint("rebalance", SLICE[0]).write.mode("overwrite").partitionBy(SLICE[0]).parquet(path)
        if any(name.startswith(SLICE[0]) for name in Fs(self.spark).list(path)):
            self._judge_grown(self.spark.read.parquet(path).agg(F.min(SLICE[0])).first()[0], closing=False)

    def close(self) -> None:
        """The landing window has ended: judge every slice that still waits."""
        if Fs(self.spark).exists(self.landed):
            self._judge_grown(None, closing=True)

    def rows(self, first_day: dt.date | None = None) -> DataFrame:
        """All rows landed so far, or those of slices from one day on."""
        rows = self.spark.read.parquet(self.landed)
        return rows if first_day is None else rows.where(F.col(SLICE[0]) >= F.lit(first_day))

    def _judge_grown(self, first_day: dt.date | None, closing: bool) -> None:
        judged = self.judged()
        last = judged.agg(F.max(F.struct(*SLICE))).first()[0] if judged is not None else None
        if last is None:
            first_day = None
        else:
            first_day = min(first_day or last[0], last[0])
        rows = self.rows(first_day)
        counts = rows.groupBy(*SLICE).agg(
            F.count_distinct("table_name", "change_seq").alias("changes"),
            *[F.count_if(F.col("table_name") == t.name).alias(t.name) for t in self.tables],
        )
        if judged is not None:
            counts = counts.join(judged.select(*SLICE, "landed"), list(SLICE), "left")
        else:
            counts = counts.withColumn("landed", F.lit(None))
        # One row per slice since the first one that a batch touched.
        slices = {tuple(r[:2]): r for r in counts.collect()}
        newest = [max((s for s, r in slices.items() if r[t.name]), default=None) for t in self.tables]
        grown = sorted(s for s, r in slices.items() if r["changes"] > (r["landed"] or 0))
        if not closing:
            first_open = None if None in newest else min(newest)
            grown = [s for s in grown if last and s <= tuple(last) or first_open and s < first_open]
        if grown:
            self.judge(grown)


def _of(slots: Sequence[tuple], spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(slots, "run_date date, run_hour int")


def _landed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SLICE).agg(F.count_distinct("table_name", "change_seq").alias("landed"))


class GateReporter(WholeSlices):
    """The quality gate outcome of every landing slice."""

    def __init__(self, spark: SparkSession, landed: str, log: UpdateLog, tables: Sequence[MergedTable] = MERGED_TABLES):
        super().__init__(spark, landed, [t for t in tables if t.checked])
        self.log = log

    def judged(self) -> DataFrame | None:
        return self.log.read(self.spark, list(SLICE))

    def judge(self, slots: Sequence[tuple]) -> None:
        wanted = _of(slots, self.spark)
        rows = self.rows(slots[0][0]).join(F.broadcast(wanted), list(SLICE), "left_semi")
        changes = _split(rows, self.tables)
        staged = {t.name: stage_slices(changes[t.name], t) for t in self.tables}
        gate = first_failure(quality_gate(staged, self.tables, within=SLICE, batches=wanted), SLICE)
        counts = _landed(rows)
        for t in self.tables:
            n = staged[t.name].groupBy(*SLICE).agg(F.count(F.lit(1)).alias(f"{t.name}_rows"))
            counts = counts.join(n, list(SLICE), "left")
        report = counts.join(gate, list(SLICE), "left").select(
            *SLICE,
            *[F.coalesce(f"{t.name}_rows", F.lit(0)).cast("bigint").alias(f"{t.name}_rows") for t in self.tables],
            (F.col("failed_checks") == 0).alias("passed"),
            F.col("failed_checks").cast("int"),
            F.col("first_failed_order").cast("int"),
            "landed",
        )
        self.log(report, len(Fs(self.spark).list(self.log.path)))


class ChangeApplier(WholeSlices):
    """Drift check, staging, gate and upsert of every landing slice, in ascending order.

    The staged rows of all applied slices are published for all tables
    together, and the outcome of every slice with them.  A slice that is
    judged again takes the tables back to their version before it; it and all
    later slices are then applied anew, as if everything had landed in time.
    """

    def __init__(self, store: VersionedStore, snapshots: DataFrame, landed: str, tables: Sequence[MergedTable] = MERGED_TABLES):
        super().__init__(store.spark, landed, tables)
        self.store = store
        self.snapshots = snapshots

    def judged(self) -> DataFrame | None:
        """Every slice's status, first failure, staged rows and landed changes."""
        path = (self.store.latest() or {"info": {}})["info"].get("outcomes")
        return self.spark.read.parquet(path) if path else None

    def _version_before(self, slot: tuple) -> tuple[dict, tuple | None]:
        """The newest version with all slices before ``slot`` as they are now judged, and its last slice."""
        for version in self.store.versions():
            span = version["info"].get("slices")
            if not span:
                return version, None
            first, last = ((dt.date.fromisoformat(d), h) for d, h in span)
            if last < slot:
                return version, last
            slot = min(slot, first)
        raise ValueError(f"no published version under {self.store.root}")

    def judge(self, slots: Sequence[tuple]) -> None:
        known = self.judged()
        base, last = self._version_before(slots[0])
        rows = self.rows(last[0] if last else None)
        again = known.select(*SLICE) if known is not None else _of([], self.spark)
        wanted = again.union(_of(slots, self.spark)).distinct()
        if last:
            wanted = wanted.where(F.struct(*SLICE) > F.struct(F.lit(last[0]).alias(SLICE[0]), F.lit(last[1]).alias(SLICE[1])))
        rows = rows.join(F.broadcast(wanted), list(SLICE), "left_semi")
        feed = ChangeFeed(changes=_split(rows, self.tables), snapshots=self.snapshots)
        staged = staged_all(feed, self.tables)
        outcomes = slot_outcomes(feed, wanted, self.tables, staged, use_health=False, with_counts=True)
        outcomes = outcomes.join(_landed(rows), list(SLICE))
        if known is not None:
            outcomes = outcomes.unionByName(known.join(F.broadcast(wanted), list(SLICE), "left_anti"))
        path = f"{self.store.root}/_outcomes/v={base['version']}-{uuid.uuid4().hex}"
        outcomes.write.parquet(path)
        # The written outcomes decide, so that they are worked out once for all tables.
        applied = self.spark.read.parquet(path).where(F.col("status") == "succeeded").select(*SLICE)
        span = wanted.agg(F.min(F.struct(*SLICE)), F.max(F.struct(*SLICE))).first()
        self.store.publish_upserts(
            {t: df.join(applied, list(SLICE), "left_semi") for t, df in staged.items()},
            {t.name: t.keys for t in self.tables},
            batch_name(*span[1]),
            slot_order(F.col("run_date"), F.col("run_hour")),
            info={"slices": [[d.isoformat(), h] for d, h in span], "outcomes": path},
            onto=base,
        )


def drain(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
) -> None:
    """Run ``stream`` into a foreachBatch ``sink`` until the landed input is drained."""
    run_until_drained(stream.writeStream.outputMode(mode).foreachBatch(sink), checkpoint)
