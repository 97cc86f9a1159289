"""The daily claims job and its backfill, writing a layered lake.

Layout under one lake folder (all Parquet, partitioned by date):

* ``bronze/system=<s>/run_date=<d>/`` landed rows, with a ``_SUCCESS`` marker
  inside each complete partition (rows keep their ``source_system`` as well, as
  a folder can't tell an empty name from a missing one);
* ``silver/run_date=<d>/`` and ``gold/run_date=<d>/``;
* ``fact/rows/load=<l>/partition_date=<d>/`` the typed fact rows of one load, and
  ``fact/files/load=<l>`` the files they came from, which is the load ledger.
  Both count from the moment that the load's marker is published: a load that
  dies before leaves nothing visible, and a retry or restart finds the files
  already loaded and adds nothing;
* ``file_reports``, ``run_reports`` and ``load_metrics`` per run date;
* ``quarantine/run_date=<d>/`` rows of skipped files, kept apart.

Partitions are overwritten dynamically, so a run replaces only its own dates.
Source files are never deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.money import exact_sum
from lakegate.operators.claims import (
    FILE_KEY,
    bronze_to_silver,
    cast_flags,
    count_files,
    data_objects,
    decide_days,
    file_load_report,
    silver_to_gold,
    typed_projection,
)
from lakegate.plans.inventory import complete_dates, lake_listing, lake_partitions
from lakegate.plans.store import Fs, PublishedFolders, write_new_partitions
from lakegate.sources.tables import as_date
from lakegate.specs import BRONZE_COLUMNS, BRONZE_DDL, FACT_DDL, MARKER_NAME, MAX_ROW_DROP

# A checked bronze column may lack at most this share of its values.
NULL_THRESHOLD = 0.05

LEDGER = ("source_system", "source_file")
QUARANTINE_DDL = (
    "source_system string, file_name string, claim_id string, bad_service_date boolean, bad_amount boolean, "
    "bad_loaded_at boolean, bad_fields int, run_date date"
)
LEDGER_TEXT = "source_system string, source_file string"
LEDGER_DDL = f"partition_date date, {LEDGER_TEXT}"


@dataclass(frozen=True)
class ClaimsLake:
    """Folders of one claims lake."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def write_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``, with files of a fair size each."""
    rows = df.hint("rebalance", *by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def read_layer(spark: SparkSession, lake: ClaimsLake, name: str, dates: Sequence[dt.date]) -> DataFrame:
    """Rows of some run dates of bronze, silver or gold; none where nothing was written."""
    path = lake.path(name)
    if not Fs(spark).exists(path):
        return spark.createDataFrame([], BRONZE_DDL)
    rows = spark.read.schema(BRONZE_DDL).parquet(path)
    return rows.where(F.col("run_date").isin(list(dates))).select(*BRONZE_COLUMNS)


def _dates_frame(spark: SparkSession, dates: Sequence[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], "run_date date")


def fact_table(spark: SparkSession, lake: ClaimsLake) -> DataFrame:
    """The fact table as users see it: ten typed columns."""
    return PublishedFolders(spark, lake.path("fact")).read("rows", FACT_DDL)


def load_metrics(fact: DataFrame) -> DataFrame:
    """Post-load metrics per partition date present in ``fact``."""
    return fact.groupBy("partition_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.count_distinct("member_id").cast("bigint").alias("unique_members"),
        exact_sum("claim_amount").alias("total_claim_amount"),
        F.count_if(F.col("claim_id").isNull()).cast("bigint").alias("null_claim_ids"),
    )


def append_once(spark: SparkSession, lake: ClaimsLake, rows: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Append typed rows whose file is not in the ledger yet; returns the ledger before."""
    loads = PublishedFolders(spark, lake.path("fact"))
    ledger = loads.read("files", LEDGER_DDL).where(F.col("partition_date").isin(list(dates)))
    key = ("partition_date", *LEDGER)
    new = rows.join(ledger, [rows[c].eqNullSafe(ledger[c]) for c in key], "left_anti")
    load = loads.new()
    write_partitions(new, loads.path(load, "rows"), ["partition_date"])
    written = spark.read.schema(f"{FACT_DDL}, {LEDGER_TEXT}").parquet(loads.path(load, "rows"))
    written.select(*key).distinct().write.parquet(loads.path(load, "files"))
    loads.publish(load)
    return ledger


def _with_earlier_loads(files: DataFrame, before: DataFrame) -> DataFrame:
    """File report rows, with 'already loaded' for loaded files that ``before`` (by file) names."""
    before = before.withColumn("_before", F.lit(True))
    known = files.join(before, [files[c].eqNullSafe(before[c]) for c in FILE_KEY], "left")
    again = F.col("_before") & (F.col("status") == "loaded")
    status = F.when(again, "already loaded").otherwise(F.col("status")).alias("status")
    return known.select(*(status if c == "status" else files[c] for c in files.columns))


def run_days(
    spark: SparkSession,
    lake: ClaimsLake,
    bronze: DataFrame,
    listing: DataFrame,
    dates: Sequence[dt.date],
    max_drop: float = MAX_ROW_DROP,
) -> DataFrame:
    """Run the daily claims job for several run dates in one pass.

    Dates without bronze data objects are skipped and write nothing.  The
    others get silver and gold partitions; dates losing over ``max_drop`` of
    their rows from silver to gold halt before loading; the rest load every
    gold file without a bad value, once.  Writes a file report, a run report
    and a metrics row per date, and returns the run reports.
    """
    dates = sorted(as_date(d) for d in dates)
    dates_df = _dates_frame(spark, dates)
    with_data = [
        r["run_date"]
        for r in data_objects(listing.where(F.col("run_date").isin(dates))).select("run_date").distinct().collect()
    ]
    if with_data:
        write_partitions(bronze_to_silver(bronze.where(F.col("run_date").isin(with_data))), lake.path("silver"), ["run_date"])
        silver = read_layer(spark, lake, "silver", with_data)
        write_partitions(silver_to_gold(silver), lake.path("gold"), ["run_date"])
    silver, gold = (read_layer(spark, lake, name, with_data) for name in ("silver", "gold"))

    counts = lake.path(f"file_counts/{uuid.uuid4().hex}")
    count_files(silver).write.parquet(counts)
    fact, report, files = decide_days(spark.read.parquet(counts), gold, listing, dates_df, max_drop)
    before = append_once(spark, lake, fact, dates).select(
        F.col("partition_date").alias("run_date"), "source_system", F.col("source_file").alias("file_name"),
    )
    write_partitions(_with_earlier_loads(files, before), lake.path("file_reports"), ["run_date"])
    loaded = fact_table(spark, lake).where(F.col("partition_date").isin(dates))
    write_partitions(load_metrics(loaded), lake.path("load_metrics"), ["partition_date"])
    write_partitions(report, lake.path("run_reports"), ["run_date"])
    return spark.read.parquet(lake.path("run_reports")).where(F.col("run_date").isin(dates))


def file_ledger(spark: SparkSession, lake: ClaimsLake, bronze: DataFrame, listing: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """What the latest run of some run dates did with every bronze file.

    A file is one that holds bronze rows or is listed as a data object.  Its
    outcome is 'loaded', 'already_loaded' (by an earlier run), 'skipped' (it
    holds a bad value) or 'empty' (none of its rows reaches gold);
    ``rows_added`` counts the fact rows that this run added.  Skipped and
    halted dates have no rows here.
    """
    dates = [as_date(d) for d in dates]
    reports, ran = (spark.read.parquet(lake.path(name)) for name in ("file_reports", "run_reports"))
    ran = ran.where(F.col("run_date").isin(dates) & (F.col("status") == "succeeded")).select("run_date")
    files = bronze.select(*FILE_KEY).unionByName(data_objects(listing).select(*FILE_KEY)).distinct()
    files = files.join(ran, "run_date", "left_semi")
    reports = reports.where(F.col("run_date").isin(dates)).withColumnsRenamed({c: f"_{c}" for c in FILE_KEY})
    known = files.join(reports, [files[c].eqNullSafe(reports[f"_{c}"]) for c in FILE_KEY], "left")
    return known.select(
        "run_date",
        "source_system",
        "file_name",
        F.coalesce(F.replace("status", F.lit(" "), F.lit("_")), F.lit("empty")).alias("outcome"),
        F.when(F.col("status") == "loaded", F.col("rows")).otherwise(0).cast("bigint").alias("rows_added"),
    )


def reported_dates(spark: SparkSession, lake: ClaimsLake) -> set[dt.date]:
    """Run dates whose run report is written (the last step of a run)."""
    path = lake.path("run_reports")
    if not Fs(spark).exists(path):
        return set()
    return {r["run_date"] for r in spark.read.parquet(path).select("run_date").distinct().collect()}


def backfill(
    spark: SparkSession,
    lake: ClaimsLake,
    bronze: DataFrame,
    listing: DataFrame,
    first_day: dt.date,
    days: int,
    dates_per_run: int = 7,
    max_drop: float = MAX_ROW_DROP,
) -> DataFrame:
    """Run the daily job for every date of the span in ascending order.

    Dates are taken ``dates_per_run`` at a time (one Spark pass each).  A date
    is done once its run report exists, so a restart resumes at the first
    date without one, and the load ledger keeps any date from being loaded
    twice.  Returns the whole fact table.
    """
    first_day = as_date(first_day)
    done = reported_dates(spark, lake)
    todo = [d for d in (first_day + dt.timedelta(days=i) for i in range(days)) if d not in done]
    for i in range(0, len(todo), dates_per_run):
        run_days(spark, lake, bronze, listing, todo[i : i + dates_per_run], max_drop)
    return fact_table(spark, lake)


def load_files(
    spark: SparkSession, lake: ClaimsLake, stage: DataFrame, listing: DataFrame, run_date: dt.date
) -> DataFrame:
    """Bulk-load one run date of staged files into the fact table, skipping bad files.

    Each file is loaded whole or not at all; a file already in the ledger is
    reported 'already loaded' and adds nothing.  Returns the file report.
    """
    d = as_date(run_date)
    stage = stage.where(F.col("run_date") == F.lit(d))
    report = file_load_report(stage, listing.where(F.col("run_date") == F.lit(d)))
    good = report.where(F.col("status") == "loaded").select(*FILE_KEY)
    rows = stage.join(good, list(FILE_KEY), "left_semi")
    typed = typed_projection(rows.withColumn("source_file", F.col("file_name")), F.lit(d), carry=LEDGER)
    ledger = append_once(spark, lake, typed, [d])
    before = ledger.select(
        F.col("partition_date").alias("run_date"), "source_system", F.col("source_file").alias("file_name")
    )
    return _with_earlier_loads(report.select(*FILE_KEY, "rows", "bad_rows", "status"), before)


def quarantine(spark: SparkSession, lake: ClaimsLake, stage: DataFrame, listing: DataFrame, run_date: dt.date) -> DataFrame:
    """Rows of skipped files of one run date, with their failing fields flagged.

    Written to their own table, apart from the fact table.
    """
    d = as_date(run_date)
    stage = stage.where(F.col("run_date") == F.lit(d))
    report = file_load_report(stage, listing.where(F.col("run_date") == F.lit(d)))
    skipped = report.where(F.col("status") == "skipped").select(*FILE_KEY)
    rows = cast_flags(stage.join(skipped, list(FILE_KEY), "left_semi"))
    flags = ("bad_service_date", "bad_amount", "bad_loaded_at")
    out = rows.select(
        "run_date",
        "source_system",
        "file_name",
        F.regexp_replace("claim_id", r"^\s+|\s+$", "").alias("claim_id"),
        *flags,
        sum(F.col(f).cast("int") for f in flags).cast("int").alias("bad_fields"),
    )
    write_partitions(out, lake.path("quarantine"), ["run_date"])
    kept = spark.read.schema(QUARANTINE_DDL).parquet(lake.path("quarantine"))
    return kept.where(F.col("run_date") == F.lit(d))


def ingest_bronze(
    spark: SparkSession,
    lake: ClaimsLake,
    source: DataFrame,
    run_date: dt.date,
    null_checked: Sequence[str] = (),
    null_threshold: float = NULL_THRESHOLD,
) -> str:
    """Extract one run date from a source; returns its status, as :func:`ingest_days` does."""
    d = as_date(run_date)
    return ingest_days(spark, lake, source, [d], null_checked, null_threshold)[d][0]


def ingest_days(
    spark: SparkSession,
    lake: ClaimsLake,
    source: DataFrame,
    dates: Sequence[dt.date],
    null_checked: Sequence[str] = (),
    null_threshold: float = NULL_THRESHOLD,
) -> dict[dt.date, tuple[str, int]]:
    """Extract run dates from a source into their bronze partitions and mark them complete.

    The source is read in parallel (a partitioned JDBC read or any
    DataFrame).  All partitions of a date are replaced; those of source
    systems without rows this time become empty.  Optional checks (non-empty,
    null rates) run on a date's written rows before any marker is written; a
    ``_SUCCESS`` marker then goes inside every partition of the date.
    Returns each date's status, 'succeeded', 'skipped' (no source rows) or
    'failed', and its rows.
    """
    dates = [as_date(d) for d in dates]
    rows = source.where(F.col("run_date").isin(dates)).select(*BRONZE_COLUMNS)
    landed = {(d, system or None) for d, system in rows.select("run_date", "source_system").distinct().collect()}
    results = {d: ("skipped", 0) for d in dates}
    present = sorted({d for d, _ in landed})
    if not present:
        return results
    old = [(folder, system, d) for folder, layer, system, d in lake_partitions(spark, lake.root, present) if layer == "bronze"]
    for folder, system, d in old:
        if (d, system) not in landed:
            empty = spark.createDataFrame([], BRONZE_DDL).drop("run_date").write.mode("overwrite")
            empty.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(lake.path(folder))
    rows, by = rows.withColumn("system", F.col("source_system")), ["system", "run_date"]
    again = {d for *_, d in old}
    first = [d for d in present if d not in again]
    if not first or not write_new_partitions(rows.where(F.col("run_date").isin(first)), lake.path("bronze"), by):
        again = set(present)
    if again:
        write_partitions(rows.where(F.col("run_date").isin(list(again))), lake.path("bronze"), by)
    checks = read_layer(spark, lake, "bronze", present).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in null_checked]
    )
    for r in checks.collect():
        failed = any(r[f"no_{c}"] / r["rows"] > null_threshold for c in null_checked)
        results[r["run_date"]] = ("failed" if failed else "succeeded", r["rows"])
    good = [folder for folder, layer, _, d in lake_partitions(spark, lake.root, present) if layer == "bronze" and results[d][0] == "succeeded"]
    Fs(spark).touch_all(lake.root.rstrip("/"), [f"{folder}/{MARKER_NAME}" for folder in good])
    return results


def bronze_partition(spark: SparkSession, lake: ClaimsLake, run_date: dt.date) -> DataFrame:
    """The bronze rows of one run date, columns in landing order."""
    return read_layer(spark, lake, "bronze", [as_date(run_date)])


def written_listing(spark: SparkSession, lake: ClaimsLake, dates: Sequence[dt.date]) -> DataFrame:
    """The objects of the lake's partitions of some run dates, as storage lists them now; the listing is kept in the lake."""
    path = lake.path(f"listings/{uuid.uuid4().hex}")
    lake_listing(spark, lake.root, dates).write.parquet(path)
    return spark.read.parquet(path)


def ingest_and_run(
    spark: SparkSession,
    lake: ClaimsLake,
    source: DataFrame,
    run_date: dt.date,
    null_checked: Sequence[str] = (),
    null_threshold: float = NULL_THRESHOLD,
) -> DataFrame:
    """Take one run date from its source to the fact table; returns its run report.

    A date without source rows is reported as skipped; one that fails its
    bronze checks raises, before silver is touched.
    """
    if ingest_bronze(spark, lake, source, run_date, null_checked, null_threshold) == "failed":
        raise ValueError(f"bronze rows of {run_date} fail their checks")
    bronze = bronze_partition(spark, lake, run_date)
    return run_days(spark, lake, bronze, written_listing(spark, lake, [as_date(run_date)]), [run_date])


STEPS_DDL = "run_date date, step string, status string, rows bigint, total_claim_amount double"


def source_to_fact(
    spark: SparkSession,
    lake: ClaimsLake,
    source: DataFrame,
    dates: Sequence[dt.date],
    null_checked: Sequence[str] = ("claim_id",),
    null_threshold: float = NULL_THRESHOLD,
) -> DataFrame:
    """Take run dates from their source to the fact table; one row per date and step.

    The steps are source, bronze, silver, gold and fact.  A date stops where it
    has no rows ('skipped'), fails its bronze checks ('failed') or loses too
    many rows ('halted'); its later steps are 'not_run', and other dates go on.
    Only dates marked complete in the lake are transformed.
    """
    ingested = ingest_days(spark, lake, source, dates, null_checked, null_threshold)
    listing = written_listing(spark, lake, [d for d, (status, _) in ingested.items() if status == "succeeded"])
    ready = complete_dates(listing)
    reports, metrics = {}, {}
    if ready:
        bronze = read_layer(spark, lake, "bronze", ready)
        reports = {r["run_date"]: r for r in run_days(spark, lake, bronze, listing, ready).collect()}
        loaded = spark.read.parquet(lake.path("load_metrics")).where(F.col("partition_date").isin(ready))
        metrics = {r["partition_date"]: r["total_claim_amount"] for r in loaded.collect()}
    steps = []
    for d, (status, rows) in ingested.items():
        taken = [("source", "skipped" if status == "skipped" else "succeeded", rows, None)]
        if status != "skipped":
            taken.append(("bronze", status, rows, None))
        if d in reports:
            r = reports[d]
            taken += [("silver", "succeeded", r["silver_rows"], None), ("gold", r["status"], r["gold_rows"], None)]
            if r["status"] == "succeeded":
                taken.append(("fact", "succeeded", r["rows_loaded"], metrics.get(d)))
        not_run = [(step, "not_run", 0, None) for step in ("source", "bronze", "silver", "gold", "fact")[len(taken) :]]
        steps += [(d, *step) for step in taken + not_run]
    return spark.createDataFrame(steps, STEPS_DDL)
