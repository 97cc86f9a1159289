"""Studies of the claims lake: rules and what they reject, rows that were lost, and members and providers over time."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.secret import keyed_hash
from lakegate.functions.text import amount_or_null, date_or_null, tidy, timestamp_or_null
from lakegate.functions.time import day_calendar
from lakegate.jobs.claims import DAYS, FIRST_DAY, fact_rows
from lakegate.operators.claims import FILE_KEY, count_files, decide_days, has_amount
from lakegate.operators.claims import bronze_to_silver as bronze_to_silver_op
from lakegate.operators.claims import silver_to_gold as silver_to_gold_op
from lakegate.operators.rules import Rules, claim_rules, rule_counts, with_broken_rules
from lakegate.plans.claims import write_partitions
from lakegate.session import work_folder
from lakegate.sources.tables import as_date, read_table

#: Size of a day's sketch of members (log2 of the ids it keeps): 256 KB at most, and about 0.6% standard error.
SKETCH_LG_K = 15
SPANS = (1, 7, 30)
#: Visits at most so many days apart link their providers.
LINK_DAYS = 30


def claims_rules_run(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Split silver claims by a list of rules, and count per run date what each rule rejects.

    Accepted rows are written to ``gold`` and the others, with the rules they
    break, to ``rejected``, both by run date.
    """
    rules, folder = claim_rules() if rules is None else rules, work_folder(spark, "claim-rules")
    judged = with_broken_rules(bronze_to_silver_op(read_table(spark, root, "claim_records")), rules)
    write_partitions(judged, f"{folder}/judged", ["run_date"])
    judged = spark.read.parquet(f"{folder}/judged")
    accepted = F.size("broken_rules") == 0
    write_partitions(judged.where(accepted).drop("broken_rules"), f"{folder}/gold", ["run_date"])
    write_partitions(judged.where(~accepted), f"{folder}/rejected", ["run_date"])
    return rule_counts(judged, rules, ["run_date"])


def claims_lost_rows(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Silver rows that the backfill did not load, why, and whether the row itself was ``sound``.

    The cause is that the date was 'not_run', 'skipped' or 'halted', that the
    row has 'no_amount', or that it shares a 'bad_file' with a value that fails its cast.
    """
    bronze, listing = (read_table(spark, root, t) for t in ("claim_records", "lake_objects"))
    silver = bronze_to_silver_op(bronze)
    per_file = count_files(silver)
    _, report, _ = decide_days(per_file, silver_to_gold_op(silver), listing, day_calendar(spark, first_day, days))
    bad = per_file.where("bad").select(*[F.col(c).alias(f"_{c}") for c in FILE_KEY])
    rows = silver.join(report.select("run_date", "status"), "run_date", "left")
    rows = rows.join(bad, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FILE_KEY], "left")
    cause = (
        F.when(F.col("status").isNull(), "not_run")
        .when(F.col("status") != "succeeded", F.col("status"))
        .when(~F.coalesce(has_amount(), F.lit(False)), "no_amount")
        .when(F.col("_run_date").isNotNull(), "bad_file")
    )
    casts = {"service_date": date_or_null, "claim_amount": amount_or_null, "loaded_at": timestamp_or_null}
    sound = F.coalesce(has_amount(), F.lit(False))
    for name, cast in casts.items():
        sound &= F.col(name).isNull() | cast(name).isNotNull()
    out = rows.select(
        "run_date", "source_system", "file_name", "claim_id", "member_id", "claim_amount", cause.alias("cause"), sound.alias("sound")
    )
    return out.where(F.col("cause").isNotNull())


def claims_research_extract(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """All loaded claims without recognisable ids, written as a table of their own.

    Claims, members and providers are named by keyed hashes, and each
    member's service dates are moved back by a number of days of their own,
    from 1 to 365.  The same ``secret`` gives the same keys and dates; without
    one, a new secret is made up and forgotten.
    """
    secret = secrets.token_hex(32) if secret is None else secret
    target = f"{work_folder(spark, 'research')}/claims"
    keys = {c: keyed_hash(F.col(c), secret, "id").alias(c.replace("_id", "_key")) for c in ("claim_id", "member_id", "provider_id")}
    moved = F.conv(F.substring(keyed_hash(F.col("member_id"), secret, "days"), 1, 12), 16, 10).cast("long") % 365 + 1
    fact_rows(spark, root).select(
        *keys.values(), F.date_sub("service_date", moved.cast("int")).alias("service_date"),
        "claim_amount", "diagnosis_code", "procedure_code", "claim_status",
    ).write.parquet(target)
    return spark.read.parquet(target)


def store_member_sketches(claims: DataFrame, path: str) -> None:
    """Keep one sketch of the members with claims per run date; dates that were stored before are replaced."""
    members = claims.select("run_date", tidy("member_id").alias("member")).where("member <> ''")
    daily = members.groupBy("run_date").agg(F.theta_sketch_agg("member", SKETCH_LG_K).alias("members"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)


def retention(daily: DataFrame, days: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Members active in the ``span_days`` days up to each run date, those who return from the span before, and those lost since.

    ``daily`` holds the sketches of :func:`store_member_sketches`; claims are not read.
    """
    longest = max(spans)
    ends = days.select(F.explode(F.array("run_date", *[F.date_sub("run_date", n) for n in spans])).alias("last")).distinct()
    span = ends.select("last", F.explode(F.array(*map(F.lit, spans))).alias("span_days"))
    span = span.select("*", F.explode(F.sequence(F.date_sub("last", longest - 1), "last")).alias("run_date"))
    span = span.where(F.datediff("last", "run_date") < F.col("span_days"))
    sketches = span.join(daily, "run_date").groupBy("last", "span_days").agg(F.theta_union_agg("members", SKETCH_LG_K).alias("members"))

    now, before = sketches.withColumnRenamed("members", "now"), sketches.withColumnRenamed("members", "before")
    out = days.select("run_date", F.explode(F.array(*map(F.lit, spans))).alias("span_days"))
    out = out.join(now.withColumnRenamed("last", "run_date"), ["run_date", "span_days"], "left")
    out = out.join(before.select(F.expr("date_add(last, span_days)").alias("run_date"), "span_days", "before"), ["run_date", "span_days"], "left")
    lost = F.when(F.col("now").isNull(), F.col("before")).otherwise(F.theta_difference("before", "now"))
    found = {"members": F.col("now"), "returning": F.theta_intersection("now", "before"), "lapsed": lost}
    return out.select(
        "run_date", "span_days",
        *[F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias(name) for name, sketch in found.items()],
    )


def member_retention(spark: SparkSession, root: str, first_day=FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Active, returning and lapsed members per run date for days, weeks and months, from stored daily sketches."""
    path = f"{work_folder(spark, 'member-sketches')}/daily"
    store_member_sketches(read_table(spark, root, "claim_records"), path)
    daily = spark.read.schema("members binary, run_date date").parquet(path)
    return retention(daily, day_calendar(spark, as_date(first_day), days))


def provider_shared_members(spark: SparkSession, root: str, link_days: int = LINK_DAYS) -> DataFrame:
    """Pairs of providers that saw the same members within ``link_days`` days, and how often in which order."""
    visits = read_table(spark, root, "claim_records").select(
        tidy("member_id").alias("member"), tidy("provider_id").alias("provider"), date_or_null(tidy("service_date")).alias("day")
    )
    visits = visits.where("member <> '' and provider <> '' and day is not null").distinct()
    # A visit meets those of its own stretch of days and of both next to it, so a member's far visits never meet.
    stretch = F.floor(F.unix_date("day") / (link_days + 1))
    first = visits.select("member", F.col("provider").alias("provider_a"), F.col("day").alias("day_a"), stretch.alias("stretch"))
    second = visits.select(
        "member", F.col("provider").alias("provider_b"), F.col("day").alias("day_b"),
        F.explode(F.sequence(stretch - 1, stretch + 1)).alias("stretch"),
    )
    apart = F.datediff("day_b", "day_a")
    linked = first.join(second, ["member", "stretch"]).where((F.col("provider_a") < F.col("provider_b")) & (F.abs(apart) <= link_days))
    per_member = linked.groupBy("provider_a", "provider_b", "member").agg(
        F.count(F.lit(1)).alias("visit_pairs"), F.count_if(apart > 0).alias("a_first"), F.count_if(apart == 0).alias("same_day")
    )
    return per_member.groupBy("provider_a", "provider_b").agg(
        F.count(F.lit(1)).alias("shared_members"), *[F.sum(c).alias(c) for c in ("visit_pairs", "a_first", "same_day")]
    )
