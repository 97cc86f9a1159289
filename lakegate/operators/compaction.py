"""Change-log compaction: one change per sequence number, one image per key.

Both are aggregations rather than windows.  An aggregation combines rows on
the map side before the shuffle, so a hot key (one customer holding a large
share of all changes) reaches its reducer as one pre-reduced row per map
task instead of as every raw row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.specs import CHANGE_ORDER


def all_present(keys: Sequence[str]) -> Column:
    """True when every key part is non-null (never null itself)."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def dedupe_changes(changes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Collapse re-delivered changes: rows with one ``change_seq`` are copies."""
    return changes.dropDuplicates([*within, "change_seq"])


def latest_per_key(
    changes: DataFrame,
    keys: Sequence[str],
    within: Sequence[str] = (),
    order: Sequence[str] = CHANGE_ORDER,
) -> DataFrame:
    """Keep, per key, the image with the greatest ``order`` (commit time, then sequence).

    Rows with any null key part cannot be matched to a key, so each is kept
    (re-deliveries collapsed).  ``within`` names extra grouping columns, such
    as the landing slice, so that many batches are compacted in one pass.
    Columns keep their input order and values.
    """
    cols = changes.columns
    grouping = [*within, *keys]
    ranked = list(order) + [c for c in cols if c not in grouping and c not in order]
    keyed = all_present(keys)
    latest = (
        changes.where(keyed)
        .groupBy(*grouping)
        .agg(F.max(F.struct(*ranked)).alias("_latest"))
        .select(*grouping, "_latest.*")
        .select(*cols)
    )
    loose = dedupe_changes(changes.where(~keyed), within)
    return latest.unionByName(loose)
