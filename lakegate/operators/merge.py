"""Delete-then-insert upsert of a staged batch into a keyed table.

Semantics (they differ from SQL MERGE on purpose):

* every target row whose whole key equals some staged key is removed; key
  equality is plain ``=``, so a null key part never matches and such rows
  stay for good;
* then every staged row is added, whatever its values or timestamps;
* several target rows with one key are all replaced by the staged rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.operators.compaction import all_present


def delete_matching(target: DataFrame, staging: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose whole key is not staged (first half of the upsert)."""
    staged_keys = staging.select(*keys).where(all_present(keys))
    return target.join(staged_keys, list(keys), "left_anti").select(*target.columns)


def append_rows(target: DataFrame, staging: DataFrame) -> DataFrame:
    """Every target row followed by every staged row, repeats kept (UNION ALL by name)."""
    return target.unionByName(staging.select(*target.columns))


def upsert(target: DataFrame, staging: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The whole new table after one delete-then-insert upsert."""
    return append_rows(delete_matching(target, staging, keys), staging)


def replay_upserts(
    base: DataFrame, staged: DataFrame, keys: Sequence[str], batch: str
) -> DataFrame:
    """The table after upserting many batches in ``batch`` order, in one pass.

    ``staged`` holds the rows of every applied batch, tagged with an orderable
    ``batch`` column; each batch holds at most one row per non-null key.
    Applying the batches one after another leaves, for each non-null key, the
    row of the last batch that staged it, or the base rows when no batch did;
    rows with a null key part are never removed.  That is what this computes,
    with one aggregation over the staged keys and one anti join, instead of
    rewriting the table once per batch.
    """
    cols = base.columns
    keyed = all_present(keys)
    rest = [c for c in cols if c not in keys]
    last = (
        staged.where(keyed)
        .groupBy(*keys)
        .agg(F.max(F.struct(F.col(batch), *rest)).alias("_last"))
        .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest])
        .select(*cols)
    )
    untouched = base.join(last.select(*keys), list(keys), "left_anti").select(*cols)
    loose = staged.where(~keyed).select(*cols)
    return untouched.unionByName(last).unionByName(loose)


def change_counts(
    target: DataFrame, staging: DataFrame, keys: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Per staged batch, target rows an upsert would remove and rows it would add.

    Each batch is applied alone to ``target``.  Target rows are first counted
    per key, so the join carries one row per key however often it repeats.
    """
    keyed = all_present(keys)
    target_counts = target.where(keyed).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    removed = (
        staging.where(keyed)
        .select(*within, *keys)
        .distinct()
        .join(target_counts, list(keys))
        .groupBy(*within)
        .agg(F.sum("_n").alias("rows_removed"))
    )
    added = staging.groupBy(*within).agg(
        F.count(F.lit(1)).alias("rows_added"),
        F.count_if(~keyed).alias("null_key_added"),
    )
    return added.join(removed, list(within), "left").select(
        *within,
        F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"),
        "rows_added",
        "null_key_added",
    )
