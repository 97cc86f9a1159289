"""Analytics over the whole change logs and production tables.

Compaction to the latest image per key, profile validity intervals and
point-in-time lookups, per-customer snapshots, approximate distinct counts
and quantiles, metadata checks and key audits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.functions.text import is_json_object, tidy
from lakegate.functions.time import whole_seconds_between
from lakegate.operators.asof import as_of, version_intervals
from lakegate.operators.compaction import all_present, dedupe_changes, latest_per_key
from lakegate.operators.merge import change_counts
from lakegate.plans.cdc import stage_slices
from lakegate.sources.tables import load_feed
from lakegate.specs import CUSTOMER_EVENTS, CUSTOMER_PROFILE, MERGED_TABLES, SLICE, SUBSCRIPTION_CHANGES, MergedTable

# Metadata longer than this many characters is reported as long.
LONG_METADATA = 4096
# Size of the distinct-count sketch (log2 of its buckets): about 0.4% relative
# standard error, exact while a group holds few distinct values.
SKETCH_LG_K = 16
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def _compact(spark: SparkSession, root: str, table: MergedTable) -> DataFrame:
    feed = load_feed(spark, root)
    return latest_per_key(feed.changes[table.name], table.keys)


def compact_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Whole event change log compacted to the latest image per (customer, event)."""
    return _compact(spark, root, CUSTOMER_EVENTS)


def compact_profile_log(spark: SparkSession, root: str) -> DataFrame:
    """Whole profile change log compacted to the latest image per customer."""
    return _compact(spark, root, CUSTOMER_PROFILE)


def compact_subscription_log(spark: SparkSession, root: str) -> DataFrame:
    """Whole subscription change log compacted to the latest image per subscription."""
    return _compact(spark, root, SUBSCRIPTION_CHANGES)


def _keyed_latest(feed, table: MergedTable) -> DataFrame:
    changes = feed.changes[table.name].where(all_present(table.keys))
    return latest_per_key(changes, table.keys)


def _profile_images(profiles: DataFrame) -> DataFrame:
    """Profile images of non-null customers, re-deliveries once, text normalised."""
    images = dedupe_changes(profiles.where(F.col("customer_id").isNotNull()))
    return images.select(
        "customer_id",
        "change_seq",
        "commit_ts",
        F.lower(tidy("segment")).alias("segment"),
        F.lower(tidy("risk_tier")).alias("risk_tier"),
    )


def profile_intervals(profiles: DataFrame) -> DataFrame:
    """Validity interval of every profile image.

    Images of a customer are ordered by commit time, then sequence; each is
    valid from its commit time until the next image's.
    """
    iv = version_intervals(_profile_images(profiles), "customer_id", "commit_ts", ["change_seq"], ["segment", "risk_tier"])
    return iv.select("customer_id", "version", "change_seq", "segment", "risk_tier", "valid_from", "valid_to")


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every customer profile image."""
    feed = load_feed(spark, root)
    return profile_intervals(feed.changes["customer_profile"])


def event_segment_asof(spark: SparkSession, root: str) -> DataFrame:
    """Event changes tagged with the profile segment in force at commit time, per day and segment.

    The image in force is the customer's last image committed at or before
    the event (ties: greatest sequence), which is the image whose validity
    interval holds the commit time.
    """
    feed = load_feed(spark, root)
    images = _profile_images(feed.changes["customer_profile"]).select("customer_id", "commit_ts", "change_seq", "segment")
    events = dedupe_changes(
        feed.changes["customer_events"].where(F.col("customer_id").isNotNull()).select("change_seq", "customer_id", "commit_ts")
    )
    tagged = as_of(events, images, "customer_id", "commit_ts", "commit_ts", ["change_seq"], ["segment"])
    return tagged.groupBy(F.to_date("commit_ts").alias("day"), "segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"), F.count_distinct("customer_id").cast("bigint").alias("customers")
    )


def subscription_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Latest subscription states by month of effective date and normalised change type."""
    feed = load_feed(spark, root)
    latest = _keyed_latest(feed, SUBSCRIPTION_CHANGES)
    return latest.groupBy(
        F.trunc("effective_date", "month").alias("month"), F.upper(tidy("change_type")).alias("change_type")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("subscriptions"), F.count_distinct("customer_id").cast("bigint").alias("customers"))


def customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One current row per customer from the latest profile, events and subscriptions."""
    feed = load_feed(spark, root)
    profiles = _keyed_latest(feed, CUSTOMER_PROFILE).select(
        "customer_id", F.lower(tidy("segment")).alias("segment"), F.lower(tidy("risk_tier")).alias("risk_tier")
    )
    events = _keyed_latest(feed, CUSTOMER_EVENTS).groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"))
    subs = _keyed_latest(feed, SUBSCRIPTION_CHANGES).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.upper(tidy("change_type")) == "CANCEL").alias("cancelled"),
    )
    joined = profiles.join(events, "customer_id", "full").join(subs, "customer_id", "full")
    return joined.select(
        "customer_id",
        "segment",
        "risk_tier",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("events", "subscriptions", "cancelled")],
    )


def event_metadata_check(spark: SparkSession, root: str) -> DataFrame:
    """Per landing slice: event changes with missing, invalid-JSON or very long metadata."""
    feed = load_feed(spark, root)
    changes = dedupe_changes(feed.changes["customer_events"].select(*SLICE, "change_seq", "metadata"), SLICE)
    m = F.col("metadata")
    return changes.groupBy(*SLICE).agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.count_if(m.isNull()).cast("bigint").alias("null_metadata"),
        F.count_if(~is_json_object(m)).cast("bigint").alias("invalid_metadata"),
        F.count_if(F.length(m) > LONG_METADATA).cast("bigint").alias("long_metadata"),
        F.max(F.length(m)).cast("int").alias("max_length"),
    )


def approx_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per landing date: exact distinct changes and a sketch estimate of distinct customers.

    Re-deliveries are dropped first, so both figures come from one
    aggregation; the distinct-count sketch is merged map side, so memory per
    date stays fixed however many customers it has.
    """
    feed = load_feed(spark, root)
    changes = dedupe_changes(feed.changes["customer_events"].select("run_date", "change_seq", "customer_id"), ["run_date"])
    return changes.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_LG_K)).cast("double").alias("customers_estimate"),
    )


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per change table and landing date: changes, approximate median and p99 lag, exact max."""
    feed = load_feed(spark, root)
    parts = []
    for t in MERGED_TABLES:
        changes = dedupe_changes(feed.changes[t.name].select("change_seq", "run_date", "commit_ts", "landed_ts"))
        lag = whole_seconds_between("commit_ts", "landed_ts")
        q = F.percentile_approx(lag, [0.5, 0.99], QUANTILE_ACCURACY)
        parts.append(
            changes.groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("changes"), q.alias("_q"), F.max(lag).alias("max_lag"))
            .select(
                F.lit(t.name).alias("table_name"),
                "run_date",
                F.col("changes").cast("bigint"),
                F.col("_q")[0].cast("bigint").alias("p50"),
                F.col("_q")[1].cast("bigint").alias("p99"),
                F.col("max_lag").cast("bigint"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def top_customers_by_changes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The customers with the most event changes over the whole feed, and their share.

    Top-k runs as a per-partition top-k merged on the driver side of the
    plan (no global sort of all customers).
    """
    feed = load_feed(spark, root)
    changes = dedupe_changes(feed.changes["customer_events"].select("change_seq", "customer_id", "event_id"))
    per = changes.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("event_id").alias("events")
    )
    total = changes.count()
    top = per.where(F.col("customer_id").isNotNull()).orderBy(F.desc("changes"), F.asc("customer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("changes"), F.asc("customer_id")))
    return top.withColumn("_total", F.lit(total)).select(
        rank.cast("int").alias("rank"),
        "customer_id",
        F.col("changes").cast("bigint"),
        F.col("events").cast("bigint"),
        (F.col("changes") / F.col("_total")).cast("double").alias("share"),
    )


def production_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per production table: rows, null-key rows, repeated keys, surplus and exact duplicates.

    One aggregation chain: rows are counted per distinct row, those counts per
    key, and the key counts once more; each step is combined map side.
    """
    feed = load_feed(spark, root)
    parts = []
    for t in MERGED_TABLES:
        prod = feed.production[t.name]
        per_row = prod.groupBy(*prod.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy(*t.keys).agg(
            F.sum("_n").alias("_n"), F.sum(F.col("_n") - 1).alias("_copies"), F.max(all_present(t.keys).cast("int")).alias("_keyed")
        )
        keyed_dup = (F.col("_keyed") == 1) & (F.col("_n") > 1)
        agg = per_key.agg(
            F.sum("_n").alias("rows"),
            F.sum(F.when(F.col("_keyed") == 0, F.col("_n"))).alias("null_key_rows"),
            F.count_if(keyed_dup).alias("duplicated_keys"),
            F.sum(F.when(keyed_dup, F.col("_n") - 1)).alias("surplus_rows"),
            F.sum("_copies").alias("exact_duplicate_rows"),
        )
        parts.append(
            agg.select(
                F.lit(t.name).alias("table_name"),
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("rows", "null_key_rows", "duplicated_keys", "surplus_rows", "exact_duplicate_rows")],
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def upsert_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per table and landing slice: production rows one upsert would remove and add."""
    feed = load_feed(spark, root)
    parts = []
    for t in MERGED_TABLES:
        prod = feed.production[t.name]
        counts = change_counts(prod, stage_slices(feed.changes[t.name], t), t.keys, SLICE)
        size = prod.count()
        parts.append(
            counts.withColumn("_prod", F.lit(size)).select(
                F.lit(t.name).alias("table_name"),
                *SLICE,
                "rows_removed",
                F.col("rows_added").cast("bigint"),
                F.col("null_key_added").cast("bigint"),
                (F.col("_prod") - F.col("rows_removed") + F.col("rows_added")).cast("bigint").alias("rows_after"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
