"""Comparing two copies of a table row by row.  All rows are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lakegate.jobs import cdc
from lakegate.operators.compare import row_differences
from lakegate.sources.tables import load_feed
from lakegate.specs import MERGED_TABLES
from tests.conftest import data_dir

DDL = "id bigint, name string, place string, amount double"


@pytest.mark.parametrize("buckets", [1, 7, 1 << 16])
def test_differences_equal_a_count_of_all_rows(spark, buckets):
    rng = random.Random(5)

    def row():
        return (rng.choice([None, *range(40)]), rng.choice([None, "", "a"]), rng.choice([None, "a"]), rng.choice([None, 0.5]))

    before = [row() for _ in range(300)]
    after = before[20:] + [row() for _ in range(15)] + before[30:33]
    rng.shuffle(after)
    want, had = Counter(after), Counter(before)
    found = row_differences(spark.createDataFrame(before, DDL), spark.createDataFrame(after, DDL), ["id"], buckets).collect()
    assert {tuple(r[:4]): r["removed"] for r in found if r["removed"]} == dict(had - want)
    assert {tuple(r[:4]): r["added"] for r in found if r["added"]} == dict(want - had)
    assert len(found) == len(had - want) + len(want - had)


def test_values_that_swap_columns_and_empty_tables(spark):
    one, other = ([(1, *names, 1.0)] for names in ((None, "a"), ("a", None)))
    frames = [spark.createDataFrame(rows, DDL) for rows in (one, other, [])]
    assert row_differences(frames[0], frames[1], ["id"]).count() == 2
    assert [(r["removed"], r["added"]) for r in row_differences(frames[0], frames[2], ["id"]).collect()] == [(1, 0)]
    assert row_differences(frames[0], frames[0], ["id"]).count() == row_differences(frames[2], frames[2], ["id"]).count() == 0


def test_changes_of_a_slice_equal_a_full_comparison(spark):
    root = data_dir("sf0.01")
    feed, want = load_feed(spark, root), Counter()
    upserts = {"customer_events": cdc.upsert_events, "customer_profile": cdc.upsert_profiles, "subscription_changes": cdc.upsert_subscriptions}
    for t in MERGED_TABLES:
        now, was = upserts[t.name](spark, root).select(*t.columns), feed.production[t.name].select(*t.columns)
        want[t.name, "rows_removed"] = was.exceptAll(now).count()
        want[t.name, "rows_added"] = now.exceptAll(was).count()
    found = Counter()
    for r in cdc.cdc_slice_changes(spark, root).collect():
        assert r["change"] == ("replaced" if r["rows_removed"] and r["rows_added"] else "added" if r["rows_added"] else "removed")
        for side in ("rows_removed", "rows_added"):
            found[r["table_name"], side] += r[side]
    assert found == want and sum(want.values()) > 0
