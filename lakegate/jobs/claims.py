"""Claims jobs over a table folder holding ``claim_records`` (landed bronze rows,
all text) and ``lake_objects`` (the object listing of the claims lake).

Jobs that only compute read the tables and return a DataFrame.  Jobs that
are pipelines (ingest, daily run, backfill, fact load, quarantine) write a
lake under a new folder of the shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.functions.money import exact_sum
from lakegate.functions.text import amount_or_null, date_or_null, tidy, timestamp_or_null
from lakegate.functions.time import day_calendar
from lakegate.operators.claims import (
    any_bad,
    bronze_to_silver as bronze_to_silver_op,
    cast_flags,
    claims_outcomes,
    file_load_report as file_load_report_op,
    silver_to_gold as silver_to_gold_op,
    tidy_claims,
    typed_projection,
)
from lakegate.operators.guards import layer_file_audit as layer_file_audit_op
from lakegate.operators.guards import partition_readiness
from lakegate.operators.quality import reconcile_row_counts
from lakegate.plans import claims as plan
from lakegate.plans.inventory import audit_lake
from lakegate.session import work_folder
from lakegate.sources.tables import as_date, read_table
from lakegate.specs import BRONZE_COLUMNS, FACT_COLUMNS, FACT_NAMES, MARKER_NAME, MAX_ROW_DROP

# Time span of the claims lake: 60 run dates.
FIRST_DAY = dt.date(2025, 6, 1)
DAYS = 60
# Run date used when a job is run without one.
DEFAULT_DATE = dt.date(2025, 6, 10)
# Claims are late when served more than this many days before their run date.
LATE_DAYS = 30
# Distinct-count sketch size (log2 buckets) and quantile rank accuracy.
SKETCH_LG_K = 16
QUANTILE_ACCURACY = 1000
# Amounts from here on have no room as exact decimals in sums of many rows.
LARGE_AMOUNT = 1e20


def _bronze(spark, root) -> DataFrame:
    return read_table(spark, root, "claim_records")


def _listing(spark, root) -> DataFrame:
    return read_table(spark, root, "lake_objects")


def _day(spark, root, run_date) -> DataFrame:
    return _bronze(spark, root).where(F.col("run_date") == F.lit(as_date(run_date)))


def _span(spark, first_day=FIRST_DAY, days=DAYS) -> DataFrame:
    return day_calendar(spark, first_day, days)


def fact_rows(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """The fact table a backfill of the span loads, computed in one pass without writing."""
    fact, _, _, _ = claims_outcomes(_bronze(spark, root), _listing(spark, root), _span(spark, first_day, days))
    return fact.select(*FACT_NAMES)


def first_date_with_bad_files(spark: SparkSession, root: str) -> dt.date | None:
    """Earliest run date holding a bronze value that fails its cast."""
    flagged = cast_flags(_bronze(spark, root))
    return flagged.where(any_bad(flagged)).agg(F.min("run_date")).first()[0]


# --- layers ------------------------------------------------------------------


def typed_claims(spark: SparkSession, root: str, run_date=DEFAULT_DATE) -> DataFrame:
    """One run date of bronze rows projected onto the typed fact schema."""
    d = as_date(run_date)
    return typed_projection(_day(spark, root, d), F.lit(d))


def bronze_to_silver(spark: SparkSession, root: str, run_date=DEFAULT_DATE) -> DataFrame:
    """Tidy, de-duplicated silver rows of one run date, written over that date's partition only."""
    lake = plan.ClaimsLake(work_folder(spark, "silver"))
    d = as_date(run_date)
    plan.write_partitions(bronze_to_silver_op(_day(spark, root, d)), lake.path("silver"), ["run_date"])
    return plan.read_layer(spark, lake, "silver", [d])


def silver_to_gold(spark: SparkSession, root: str, run_date=DEFAULT_DATE) -> DataFrame:
    """Gold rows of one run date (silver rows with an amount), written over that date's partition only."""
    lake = plan.ClaimsLake(work_folder(spark, "gold"))
    d = as_date(run_date)
    gold = silver_to_gold_op(bronze_to_silver_op(_day(spark, root, d)))
    plan.write_partitions(gold, lake.path("gold"), ["run_date"])
    return plan.read_layer(spark, lake, "gold", [d])


def silver_gold_reconcile(spark: SparkSession, root: str, max_drop: float = MAX_ROW_DROP) -> DataFrame:
    """Silver and gold rows per run date; dates losing over 5% fail."""
    silver = bronze_to_silver_op(_bronze(spark, root))
    out = reconcile_row_counts(silver, silver_to_gold_op(silver), ["run_date"], max_drop, ("silver_rows", "gold_rows"))
    return out.select("run_date", "silver_rows", "gold_rows", "drop_ratio", "passed")


def bronze_silver_reconcile(spark: SparkSession, root: str, max_drop: float = MAX_ROW_DROP) -> DataFrame:
    """Bronze and silver rows per run date; dates losing over 5% fail."""
    bronze = _bronze(spark, root)
    out = reconcile_row_counts(bronze, bronze_to_silver_op(bronze), ["run_date"], max_drop, ("bronze_rows", "silver_rows"))
    return out.select("run_date", "bronze_rows", "silver_rows", "drop_ratio", "passed")


# --- files and loads -------------------------------------------------------------


def file_load_report(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Per bronze file of one run date: rows, bad rows, and whether it loads or is skipped.

    Without a date, the earliest date holding a bad value is reported.
    """
    d = as_date(run_date) if run_date else first_date_with_bad_files(spark, root)
    listing = _listing(spark, root).where(F.col("run_date") == F.lit(d))
    return file_load_report_op(_day(spark, root, d), listing).select("source_system", "file_name", "rows", "bad_rows", "status")


def skipped_file_quarantine(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Rows of one run date's skipped files, flagged by failing field, kept in their own table."""
    d = as_date(run_date) if run_date else first_date_with_bad_files(spark, root)
    lake = plan.ClaimsLake(work_folder(spark, "quarantine"))
    out = plan.quarantine(spark, lake, _bronze(spark, root), _listing(spark, root), d)
    return out.select("source_system", "file_name", "claim_id", "bad_service_date", "bad_amount", "bad_loaded_at", "bad_fields")


def fact_load(spark: SparkSession, root: str, run_date=DEFAULT_DATE) -> DataFrame:
    """Load one run date's bronze files into the fact table twice; the second load adds nothing."""
    d = as_date(run_date)
    lake = plan.ClaimsLake(work_folder(spark, "fact-load"))
    bronze, listing = _bronze(spark, root), _listing(spark, root)
    for _ in range(2):
        plan.load_files(spark, lake, bronze, listing, d).collect()
    return plan.fact_table(spark, lake).where(F.col("partition_date") == F.lit(d))


def bronze_ingest(spark: SparkSession, root: str, run_date=DEFAULT_DATE) -> DataFrame:
    """Extract one run date from the claims source into its bronze partitions, marked complete."""
    d = as_date(run_date)
    lake = plan.ClaimsLake(work_folder(spark, "bronze-ingest"))
    plan.ingest_bronze(spark, lake, _bronze(spark, root), d)
    return plan.bronze_partition(spark, lake, d)


def claims_daily_run(spark: SparkSession, root: str, run_date=DEFAULT_DATE) -> DataFrame:
    """Run the daily claims job for one date and return the fact rows it loaded."""
    d = as_date(run_date)
    lake = plan.ClaimsLake(work_folder(spark, "claims-daily"))
    plan.run_days(spark, lake, _bronze(spark, root), _listing(spark, root), [d])
    return plan.fact_table(spark, lake).where(F.col("partition_date") == F.lit(d))


def claims_backfill(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS, dates_per_run: int = 30) -> DataFrame:
    """Run the daily job for every date of the span in order; the whole fact table."""
    lake = plan.ClaimsLake(work_folder(spark, "claims-backfill"))
    return plan.backfill(spark, lake, _bronze(spark, root), _listing(spark, root), first_day, days, dates_per_run)


def claims_source_to_fact(
    spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS, dates_per_run: int = 30
) -> DataFrame:
    """The whole claims job from an empty lake: status and rows of every step of every run date."""
    lake = plan.ClaimsLake(work_folder(spark, "source-to-fact"))
    dates = [as_date(first_day) + dt.timedelta(days=i) for i in range(days)]
    runs = [plan.source_to_fact(spark, lake, _bronze(spark, root), dates[i : i + dates_per_run]) for i in range(0, days, dates_per_run)]
    return reduce(DataFrame.unionByName, runs)


def claims_lake_audit(
    spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS, dates_per_run: int = 30
) -> DataFrame:
    """Run the claims job from an empty lake, then audit the files that it left in every bronze partition."""
    lake = plan.ClaimsLake(work_folder(spark, "lake-audit"))
    dates = [as_date(first_day) + dt.timedelta(days=i) for i in range(days)]
    for i in range(0, days, dates_per_run):
        plan.source_to_fact(spark, lake, _bronze(spark, root), dates[i : i + dates_per_run])
    return audit_lake(plan.written_listing(spark, lake, dates), plan.read_layer(spark, lake, "bronze", dates))


def claims_run_report(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """One status line per run date of the backfill."""
    _, report, _, _ = claims_outcomes(_bronze(spark, root), _listing(spark, root), _span(spark, first_day, days))
    return report


# --- lake audits ------------------------------------------------------------------


def bronze_readiness(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Every bronze partition of the span: availability, completeness, objects and rows."""
    listing = _listing(spark, root)
    first = as_date(first_day)
    last = first + dt.timedelta(days=days - 1)
    partitions = listing.select("source_system").distinct().select(
        "source_system", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date")
    )
    return partition_readiness(listing, _bronze(spark, root), partitions)


def layer_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Objects per layer for each partition with bronze objects; fails without silver objects."""
    return layer_file_audit_op(_listing(spark, root))


def listing_vs_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per bronze file key: whether it is listed, its size, and the rows read from it."""
    key = ["source_system", "run_date", "file_name"]
    listed = (
        _listing(spark, root)
        .where((F.col("layer") == "bronze") & (F.col("file_name") != MARKER_NAME))
        .groupBy(*key)
        .agg(F.max("size_bytes").alias("size_bytes"))
        .withColumn("listed", F.lit(True))
    )
    rows = _bronze(spark, root).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    j = listed.join(rows, key, "full")
    listed_c = F.coalesce("listed", F.lit(False))
    n = F.coalesce("rows", F.lit(0)).cast("bigint")
    state = F.when(~listed_c, "unlisted").when(n > 0, "ok").otherwise("no_rows")
    return j.select(*key, listed_c.alias("listed"), F.col("size_bytes").cast("bigint"), n.alias("rows"), state.alias("state"))


# --- claim history ----------------------------------------------------------------


def _tidy_versions(spark, root) -> DataFrame:
    """Distinct tidy bronze rows with a claim id, plus typed values for ordering."""
    tidy_rows = tidy_claims(_bronze(spark, root)).where(F.col("claim_id").isNotNull()).distinct()
    return tidy_rows.withColumns(
        {
            "_service_date": date_or_null("service_date"),
            "_amount": amount_or_null("claim_amount"),
            "_loaded_at": timestamp_or_null("loaded_at"),
        }
    )


def claim_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest landed version of every claim across all bronze dates."""
    v = _tidy_versions(spark, root)
    latest = F.struct(
        "run_date", "_loaded_at", "claim_status", "claim_amount", "file_name",
        "member_id", "provider_id", "_service_date", "_amount",
    )
    agg = v.groupBy("claim_id").agg(F.count(F.lit(1)).alias("versions"), F.max(latest).alias("l"))
    return agg.select(
        "claim_id",
        F.col("l.member_id").alias("member_id"),
        F.col("l.provider_id").alias("provider_id"),
        F.col("l._service_date").alias("service_date"),
        F.col("l._amount").alias("claim_amount"),
        F.col("l.claim_status").alias("claim_status"),
        F.col("l._loaded_at").alias("loaded_at"),
        F.col("l.run_date").alias("run_date"),
        F.col("versions").cast("bigint"),
    )


def claim_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Claims landed in more than one version, with first and last amount and status."""
    v = _tidy_versions(spark, root)
    order = F.struct("run_date", "_loaded_at", "claim_status", "claim_amount", "file_name", "_amount")
    agg = v.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min(order).alias("f"), F.max(order).alias("l")
    )
    return agg.where(F.col("versions") >= 2).select(
        "claim_id",
        F.col("versions").cast("bigint"),
        F.col("f.run_date").alias("first_run_date"),
        F.col("l.run_date").alias("last_run_date"),
        F.col("f._amount").alias("first_amount"),
        F.col("l._amount").alias("last_amount"),
        F.col("f.claim_status").alias("first_status"),
        F.col("l.claim_status").alias("last_status"),
    )


def claims_runoff(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Per valuation date and service month: claims landed so far and their amount, corrections included.

    A claim's version counts from its run date until the next run date with a
    version of it.  Each such change is one row that enters and one that
    leaves a service month, so totals are running sums of daily changes and no
    claim is repeated per valuation date.
    """
    first = as_date(first_day)
    last = first + dt.timedelta(days=days - 1)
    order = F.struct("_loaded_at", "claim_status", "claim_amount", "file_name", "_service_date", "_amount")
    versions = _tidy_versions(spark, root).where(F.col("run_date") <= F.lit(last))
    versions = versions.groupBy("claim_id", "run_date").agg(F.max(order).alias("v"))
    # At most one row per run date in each claim's window.
    left_on = F.lead("run_date").over(Window.partitionBy("claim_id").orderBy("run_date"))
    versions = versions.select(
        "run_date", left_on.alias("left_on"), F.trunc("v._service_date", "month").alias("service_month"),
        F.col("v._amount").alias("amount"),
    )
    enters = F.struct(F.greatest("run_date", F.lit(first)).alias("at"), F.lit(1).alias("sign"))
    leaves = F.struct(F.greatest("left_on", F.lit(first)).alias("at"), F.lit(-1).alias("sign"))
    moves = versions.select("service_month", "amount", F.explode(F.array(enters, F.when(F.col("left_on").isNotNull(), leaves))).alias("m"))
    moves = moves.where(F.col("m").isNotNull()).select("service_month", "m.at", "m.sign", "amount")
    # Running sums take amounts back out, so they are exact decimals; what is too large for those is summed apart.
    large = F.abs("amount") >= F.lit(LARGE_AMOUNT)
    signed = F.when(F.col("sign") < 0, -F.col("amount")).otherwise(F.col("amount"))
    daily = moves.groupBy("service_month", "at").agg(
        F.sum("sign").alias("claims"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("amounts"),
        F.sum(F.when(~large, signed).cast("decimal(32,6)")).alias("total"),
        F.sum(F.when(large, F.col("sign"))).alias("large"),
        F.sum(F.when(large, signed)).alias("large_total"),
    )
    # At most one row per valuation date in each month's window.
    by_day = Window.partitionBy("service_month").orderBy("at")
    so_far = daily.select(
        "service_month",
        "at",
        F.coalesce(F.date_sub(F.lead("at").over(by_day), 1), F.lit(last)).alias("until"),
        *[F.coalesce(F.sum(c).over(by_day), F.lit(0)).alias(c) for c in ("claims", "amounts", "total", "large", "large_total")],
    )
    total = F.col("total").cast("double") + F.when(F.col("large") > 0, F.col("large_total")).otherwise(0.0)
    return so_far.where("claims > 0").select(
        F.explode(F.sequence("at", "until")).alias("valuation_date"),
        "service_month",
        F.col("claims").cast("bigint"),
        F.when(F.col("amounts") > 0, total).alias("total_amount"),
    )


def claim_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: rows, claim ids occurring more than once, surplus rows."""
    per_key = _bronze(spark, root).groupBy("run_date", tidy("claim_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.groupBy("run_date").agg(
        F.sum("_n").alias("rows"), F.count_if(F.col("_n") > 1).alias("duplicated_keys"), F.count(F.lit(1)).alias("_g")
    )
    return agg.select(
        "run_date",
        F.col("rows").cast("bigint"),
        F.col("duplicated_keys").cast("bigint"),
        (F.col("rows") - F.col("_g")).cast("bigint").alias("surplus_rows"),
    )


def member_claim_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per member, over current claims: claims, amount, providers, denials, service span."""
    cur = claim_current_state(spark, root).where(F.col("member_id").isNotNull())
    return cur.groupBy("member_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        exact_sum("claim_amount").alias("total_amount"),
        F.count_distinct("provider_id").cast("bigint").alias("providers"),
        F.count_if(F.col("claim_status") == "DENIED").cast("bigint").alias("denied"),
        F.min("service_date").alias("first_service"),
        F.max("service_date").alias("last_service"),
    )


def approx_members_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: exact rows and an estimate of distinct members."""
    return _bronze(spark, root).groupBy("run_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(tidy("member_id"), SKETCH_LG_K)).cast("double").alias("members_estimate"),
    )


def claims_metrics_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Load-validation metrics per source system and run date over typed bronze rows."""
    bronze = _bronze(spark, root)
    typed = typed_projection(bronze, carry=("source_system", F.col("claim_amount").alias("_raw_amount")))
    return typed.groupBy("source_system", F.col("partition_date").alias("run_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.count_distinct("member_id").cast("bigint").alias("unique_members"),
        exact_sum("claim_amount").alias("total_claim_amount"),
        F.count_if(F.col("claim_id").isNull()).cast("bigint").alias("null_claim_ids"),
        F.count_if(F.col("_raw_amount").isNotNull() & F.col("claim_amount").isNull()).cast("bigint").alias("bad_amounts"),
    )


# --- fact table reports -----------------------------------------------------------


def load_validation(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Post-load metrics for every date of the span; an empty date gives (0, 0, null, 0)."""
    metrics = plan.load_metrics(fact_rows(spark, root, first_day, days))
    span = _span(spark, first_day, days).select(F.col("run_date").alias("partition_date"))
    j = span.join(metrics, "partition_date", "left")
    return j.select(
        "partition_date",
        F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce("unique_members", F.lit(0)).cast("bigint").alias("unique_members"),
        "total_claim_amount",
        F.coalesce("null_claim_ids", F.lit(0)).cast("bigint").alias("null_claim_ids"),
    )


def provider_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per partition date and provider: claims, members, amount, paid claims."""
    return fact_rows(spark, root).groupBy("partition_date", "provider_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.count_distinct("member_id").cast("bigint").alias("members"),
        exact_sum("claim_amount").alias("total_amount"),
        F.count_if(F.col("claim_status") == "PAID").cast("bigint").alias("paid_claims"),
    )


def top_providers_by_amount(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The providers with the largest total loaded amount (per-partition top-k, no global sort)."""
    per = (
        fact_rows(spark, root)
        .where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(exact_sum("claim_amount").alias("total_amount"), F.count(F.lit(1)).cast("bigint").alias("claims"))
    )
    order = [F.desc_nulls_last("total_amount"), F.asc("provider_id")]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "provider_id", "total_amount", "claims")


def amount_quantiles_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: claims with an amount and approximate median and p95 amount."""
    fact = fact_rows(spark, root).where(F.col("provider_id").isNotNull() & F.col("claim_amount").isNotNull())
    q = F.percentile_approx("claim_amount", [0.5, 0.95], QUANTILE_ACCURACY)
    return fact.groupBy("provider_id").agg(F.count(F.lit(1)).cast("bigint").alias("claims"), q.alias("_q")).select(
        "provider_id", "claims", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def claims_amount_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Claims and amounts by partition date and status, with date subtotals and a grand total."""
    fact = fact_rows(spark, root)
    agg = fact.rollup("partition_date", "claim_status").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        exact_sum("claim_amount").alias("total_amount"),
        F.count_if(F.col("claim_status") == "DENIED").alias("_denied"),
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "date").otherwise("total")
    return agg.select(
        level.alias("level"),
        "partition_date",
        "claim_status",
        "claims",
        "total_amount",
        (F.col("_denied") / F.col("claims")).cast("double").alias("denied_share"),
    )


def late_claim_share(spark: SparkSession, root: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Per partition date: dated claims, claims served over ``late_days`` earlier, and their share."""
    fact = fact_rows(spark, root)
    late = F.datediff("partition_date", "service_date") > late_days
    agg = fact.groupBy("partition_date").agg(
        F.count("service_date").cast("bigint").alias("dated_claims"),
        F.count_if(late).cast("bigint").alias("late_claims"),
        F.min("service_date").alias("oldest_service_date"),
    )
    share = F.when(F.col("dated_claims") > 0, F.col("late_claims") / F.col("dated_claims"))
    return agg.select("partition_date", "dated_claims", "late_claims", share.cast("double").alias("late_share"), "oldest_service_date")
