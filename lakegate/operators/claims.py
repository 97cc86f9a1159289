"""Claims layers: bronze text rows to silver, gold and the typed fact table.

* silver: every text value trimmed, ``claim_status`` upper-cased, exact
  duplicates collapsed (re-sends inside a file), values still text;
* gold: silver rows that carry an amount, still at claim grain;
* fact: the nine claim fields cast strictly, stamped with the run date.

A file is loaded whole or not at all: one present value that fails its cast
skips the whole file, as a bulk loader with skip-file error handling does.
All functions work on any number of run dates at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions.text import amount_or_null, bad_value, date_or_null, tidy, timestamp_or_null
from lakegate.specs import MARKER_NAME, MAX_ROW_DROP, TEMP_SUFFIX

FILE_KEY = ("run_date", "source_system", "file_name")


def tidy_claims(bronze: DataFrame, upper_status: bool = True) -> DataFrame:
    """Trim every text column; upper-case the claim status."""
    out = []
    for name, dtype in bronze.dtypes:
        c = F.col(name)
        if dtype == "string":
            c = tidy(c)
            if upper_status and name == "claim_status":
                c = F.upper(c)
        out.append(c.alias(name))
    return bronze.select(*out)


def bronze_to_silver(bronze: DataFrame) -> DataFrame:
    """Tidy rows, one per distinct combination of all columns."""
    return tidy_claims(bronze).distinct()


def has_amount() -> Column:
    """True for a silver row that belongs in gold: its amount is neither null nor empty."""
    amount = F.col("claim_amount")
    return amount.isNotNull() & (amount != "")


def silver_to_gold(silver: DataFrame) -> DataFrame:
    """Silver rows whose amount is neither null nor empty; nothing aggregated."""
    return silver.where(has_amount())


def cast_flags(df: DataFrame) -> DataFrame:
    """Add per-row flags for present values that fail their strict cast."""
    sd, amt, ts = (tidy(c) for c in ("service_date", "claim_amount", "loaded_at"))
    return df.withColumns(
        {
            "bad_service_date": bad_value(sd, date_or_null(sd)),
            "bad_amount": bad_value(amt, amount_or_null(amt)),
            "bad_loaded_at": bad_value(ts, timestamp_or_null(ts)),
        }
    )


def any_bad(df: DataFrame) -> Column:
    """True when a row has any present value that fails its cast."""
    return F.col("bad_service_date") | F.col("bad_amount") | F.col("bad_loaded_at")


def typed_projection(df: DataFrame, partition_date: Column | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The fact schema: nine fields by name, trimmed and cast, plus the run date.

    Text keeps its case.  ``partition_date`` defaults to the row's run date.
    ``carry`` names input columns passed through after the fact columns.
    """
    t = {c: tidy(c) for c in ("claim_id", "member_id", "provider_id", "diagnosis_code", "procedure_code", "claim_status")}
    return df.select(
        t["claim_id"].alias("claim_id"),
        t["member_id"].alias("member_id"),
        t["provider_id"].alias("provider_id"),
        date_or_null(tidy("service_date")).alias("service_date"),
        amount_or_null(tidy("claim_amount")).alias("claim_amount"),
        t["diagnosis_code"].alias("diagnosis_code"),
        t["procedure_code"].alias("procedure_code"),
        t["claim_status"].alias("claim_status"),
        timestamp_or_null(tidy("loaded_at")).alias("loaded_at"),
        (partition_date if partition_date is not None else F.col("run_date")).cast("date").alias("partition_date"),
        *carry,
    )


def file_status(rows: Column, bad_rows: Column) -> Column:
    """'empty' with no rows, 'skipped' with a bad row, else 'loaded'."""
    return F.when(rows == 0, "empty").when(bad_rows > 0, "skipped").otherwise("loaded")


def bronze_files(listing: DataFrame) -> DataFrame:
    """Bronze objects of the listing that can hold rows (markers excluded)."""
    return listing.where((F.col("layer") == "bronze") & (F.col("file_name") != MARKER_NAME))


def data_objects(listing: DataFrame) -> DataFrame:
    """Bronze data objects: neither the completion marker nor a .tmp leftover."""
    return bronze_files(listing).where(~F.col("file_name").endswith(TEMP_SUFFIX))


def file_load_report(bronze: DataFrame, listing: DataFrame) -> DataFrame:
    """Per bronze file (listed or holding rows): rows, bad rows and load status."""
    flagged = cast_flags(bronze)
    counts = (
        flagged.withColumn("_bad", any_bad(flagged))
        .groupBy(*FILE_KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_bad").alias("bad_rows"))
    )
    listed = bronze_files(listing).select(*FILE_KEY).distinct()
    files = listed.join(counts, list(FILE_KEY), "full")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    bad = F.coalesce("bad_rows", F.lit(0)).cast("bigint")
    return files.select(*FILE_KEY, rows.alias("rows"), bad.alias("bad_rows"), file_status(rows, bad).alias("status"))


def claims_outcomes(bronze: DataFrame, listing: DataFrame, dates: DataFrame, max_drop: float = MAX_ROW_DROP):
    """Decide every run date of ``dates`` from bronze rows; see :func:`decide_days`.

    Returns ``(fact, report, silver, gold)``.
    """
    bronze = bronze.join(dates.select("run_date"), "run_date", "left_semi")
    silver = bronze_to_silver(bronze)
    gold = silver_to_gold(silver)
    fact, report, _ = decide_days(count_files(silver), gold, listing, dates, max_drop)
    return fact, report, silver, gold


def count_files(silver: DataFrame) -> DataFrame:
    """Per file: silver rows, rows that reach gold, and whether one of those has a bad value."""
    flagged = cast_flags(silver)
    in_gold = has_amount()
    return (
        flagged.withColumn("_bad", in_gold & any_bad(flagged))
        .groupBy(*FILE_KEY)
        .agg(
            F.count(F.lit(1)).alias("silver_rows"),
            F.count_if(in_gold).alias("gold_rows"),
            F.coalesce(F.max("_bad"), F.lit(False)).alias("bad"),
        )
    )


def decide_days(
    per_file: DataFrame, gold: DataFrame, listing: DataFrame, dates: DataFrame, max_drop: float = MAX_ROW_DROP
):
    """Decide each run date of ``dates`` and build the rows its load appends.

    Returns ``(fact, report, files)``:

    * ``report`` has one row per date: status ('skipped' without bronze data
      objects in the listing, 'halted' when silver to gold loses over
      ``max_drop``, else 'succeeded'), silver and gold rows, gold files loaded
      and skipped, and rows loaded;
    * ``fact`` holds the typed rows loaded, with the file each came from in
      ``source_system`` and ``source_file``;
    * ``files`` has one row per gold file of a succeeded date: rows and
      status ('loaded' or 'skipped').

    ``per_file`` is ``count_files(silver)`` and ``gold`` is
    ``silver_to_gold(silver)``; run-date counts roll up from the file rows.  A
    job that writes several of the results writes ``per_file`` first, so that
    silver is grouped once.  The verdict is joined back to gold by a semi join, so a file holding a large
    share of the rows is never gathered into one task.
    """
    has_data = data_objects(listing).select("run_date").distinct().withColumn("has_data", F.lit(True))

    day_n = per_file.groupBy("run_date").agg(
        F.sum("silver_rows").alias("silver_rows"), F.sum("gold_rows").alias("gold_rows")
    )
    # Files that reach gold: at least one row carries an amount.
    per_file = per_file.where(F.col("gold_rows") > 0)

    days = dates.select("run_date").join(has_data, "run_date", "left").join(day_n, "run_date", "left")
    no_data = F.col("has_data").isNull()
    s = F.coalesce("silver_rows", F.lit(0)).cast("bigint")
    g = F.coalesce("gold_rows", F.lit(0)).cast("bigint")
    drop = F.when(s == 0, F.lit(0.0)).otherwise((s - g).cast("double") / s.cast("double"))
    status = F.when(no_data, "skipped").when(drop > F.lit(max_drop), "halted").otherwise("succeeded")
    days = days.select(
        "run_date",
        status.alias("status"),
        F.when(no_data, F.lit(0)).otherwise(s).cast("bigint").alias("silver_rows"),
        F.when(no_data, F.lit(0)).otherwise(g).cast("bigint").alias("gold_rows"),
    )

    go = days.where(F.col("status") == "succeeded").select("run_date")
    file_stats = (
        per_file.join(go, "run_date", "left_semi")
        .groupBy("run_date")
        .agg(
            F.count_if(~F.col("bad")).alias("files_loaded"),
            F.count_if("bad").alias("files_skipped"),
            F.sum(F.when(~F.col("bad"), F.col("gold_rows")).otherwise(0)).alias("rows_loaded"),
        )
    )
    report = days.join(file_stats, "run_date", "left").select(
        "run_date",
        "status",
        "silver_rows",
        "gold_rows",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files_loaded", "files_skipped", "rows_loaded")],
    )

    good_files = per_file.where(~F.col("bad")).select(*FILE_KEY).join(go, "run_date", "left_semi")
    # Null-safe keys: rows without a file name form one group here as they do
    # in the per-file counts, so the rows loaded always match the report.
    match = [gold[k].eqNullSafe(good_files[k]) for k in FILE_KEY]
    loaded = gold.join(good_files, match, "left_semi")
    fact = typed_projection(
        loaded.withColumn("source_file", F.col("file_name")), carry=("source_system", "source_file")
    )
    files = per_file.join(go, "run_date", "left_semi").select(
        *FILE_KEY,
        F.col("gold_rows").cast("bigint").alias("rows"),
        F.when(F.col("bad"), "skipped").otherwise("loaded").alias("status"),
    )
    return fact, report, files
