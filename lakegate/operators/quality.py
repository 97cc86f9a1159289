"""Quality checks on staged batches and on layer row counts.

Checks return report rows and never raise.  The gate reports every
check of every configured table, numbered in evaluation order (per table:
non-empty, null rate per column, duplicate keys), and a run is blocked by the
lowest-numbered failing check.

The gate reads each staging table once: rows are grouped by key with per-column
null counters, and the key groups are then summed.  With ``within`` set to
the slice columns, the same two aggregations gate every slice at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.specs import MergedTable

# A batch's change count may differ from an earlier one's by at most this share of it.
MAX_DELTA = 0.5


def _summary(staging: DataFrame, table: MergedTable, within: Sequence[str]) -> DataFrame:
    per_key = staging.groupBy(*within, *table.keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(table.null_checked)],
    )
    return per_key.groupBy(*within).agg(
        F.sum("_n").alias("rows"),
        *[F.sum(f"_null{i}").alias(f"nulls{i}") for i in range(len(table.null_checked))],
        F.count_if(F.col("_n") > 1).alias("dup_keys"),
    )


def _check_rows(table: MergedTable, first_order: int, max_delta: float | None) -> tuple[list[Column], int]:
    """One struct per check of a table, built from its summary columns."""
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("double")
    checks = []
    order = first_order

    def check(name: str, column: str | None, observed: Column, threshold: float, passed: Column) -> Column:
        return F.struct(
            F.lit(order).cast("int").alias("check_order"),
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"),
            observed.cast("double").alias("observed"),
            F.lit(float(threshold)).alias("threshold"),
            passed.alias("passed"),
        )

    checks.append(check("non_empty", None, rows, 0.0, rows > 0))
    order += 1
    if max_delta is not None:
        now, before = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("changes", "earlier"))
        swing = F.when(before > 0, F.abs(now - before) / before).otherwise(0.0)
        checks.append(check("row_count_delta", None, swing, max_delta, swing <= F.lit(float(max_delta))))
        order += 1
    for i, c in enumerate(table.null_checked):
        nulls = F.coalesce(F.col(f"nulls{i}"), F.lit(0)).cast("double")
        rate = F.coalesce(F.try_divide(nulls, rows), F.lit(0.0))
        checks.append(check("null_rate", c, rate, table.null_threshold, rate <= F.lit(table.null_threshold)))
        order += 1
    dups = F.coalesce(F.col("dup_keys"), F.lit(0)).cast("double")
    checks.append(check("duplicate_keys", None, dups, 0.0, dups == 0))
    order += 1
    return checks, order


def quality_gate(
    staged: Mapping[str, DataFrame],
    tables: Sequence[MergedTable],
    within: Sequence[str] = (),
    batches: DataFrame | None = None,
    landed: Mapping[str, DataFrame] | None = None,
    max_delta: float = MAX_DELTA,
) -> DataFrame:
    """Every check of every checked table, one row per check (and per batch).

    ``staged`` maps table name to its staging rows.  With ``within`` empty the
    result has one row per check.  Otherwise ``batches`` lists the batches to
    report (distinct ``within`` values); a batch with no staged rows of a
    table fails that table's non-empty check.

    ``landed`` switches on a row-count check right after the non-empty one: it
    maps table name to the batches' ``changes`` and those of an ``earlier``
    batch, which may differ by ``max_delta`` of the earlier number.  A batch
    without earlier changes passes it.
    """
    parts = []
    order = 1
    for table in tables:
        if not table.checked:
            continue
        summary = _summary(staged[table.name], table, within)
        if within:
            summary = batches.select(*within).join(summary, list(within), "left")
        if landed is not None:
            summary = summary.join(landed[table.name], list(within), "left")
        checks, order = _check_rows(table, order, None if landed is None else max_delta)
        parts.append(summary.select(*within, F.explode(F.array(*checks)).alias("c")).select(*within, "c.*"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def first_failure(report: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per batch: checks failed, lowest failing order, its check and table."""
    failing = F.struct("check_order", "check_name", "table_name")
    agg = report.groupBy(*within).agg(
        F.count_if(~F.col("passed")).cast("int").alias("failed_checks"),
        F.min(F.when(~F.col("passed"), failing)).alias("_first"),
    )
    return agg.select(
        *within,
        "failed_checks",
        F.col("_first.check_order").alias("first_failed_order"),
        F.col("_first.check_name").alias("first_failed_check"),
        F.col("_first.table_name").alias("first_failed_table"),
    )


def check_non_empty(df: DataFrame) -> DataFrame:
    """One row: rows and whether there is at least one."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", (F.col("rows") > 0).alias("passed"))


def check_null_rates(df: DataFrame, columns: Sequence[str], threshold: float) -> DataFrame:
    """Per column: nulls / rows (0 on no rows) and whether it is within the threshold."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    per_col = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(columns)])
    )
    out = agg.select("rows", per_col.alias("c")).select("c.column_name", "rows", "c.nulls")
    rate = F.coalesce(F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double")), F.lit(0.0))
    return out.withColumn("null_rate", rate).withColumn("passed", rate <= F.lit(float(threshold)))


def check_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of key combinations occurring more than once; nulls group together."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("duplicated_keys"))
        .select("duplicated_keys", (F.col("duplicated_keys") == 0).alias("passed"))
    )


def drop_ratio(upstream: Column, downstream: Column) -> Column:
    """(up - down) / up, or 0 when the upstream is empty; a gain is negative."""
    up = upstream.cast("double")
    return F.when(up == 0, F.lit(0.0)).otherwise((up - downstream.cast("double")) / up)


def reconcile_row_counts(
    upstream: DataFrame,
    downstream: DataFrame,
    by: Sequence[str],
    max_drop: float,
    names: tuple[str, str] = ("upstream_rows", "downstream_rows"),
) -> DataFrame:
    """Row counts of two layers per ``by`` group; fails groups losing over ``max_drop``.

    Exactly ``max_drop`` passes.  A group missing from one side counts 0 there.
    """
    up = upstream.groupBy(*by).agg(F.count(F.lit(1)).alias(names[0]))
    down = downstream.groupBy(*by).agg(F.count(F.lit(1)).alias(names[1]))
    joined = up.join(down, list(by), "full")
    u = F.coalesce(F.col(names[0]), F.lit(0)).cast("bigint")
    d = F.coalesce(F.col(names[1]), F.lit(0)).cast("bigint")
    ratio = drop_ratio(u, d)
    return joined.select(
        *by, u.alias(names[0]), d.alias(names[1]), ratio.alias("drop_ratio"), (ratio <= F.lit(max_drop)).alias("passed")
    )
