"""Semantics of the core operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from lakegate.functions.text import amount_or_null, date_or_null, is_json_object, tidy, timestamp_or_null
from lakegate.operators.compaction import latest_per_key
from lakegate.operators.merge import change_counts, delete_matching, replay_upserts, upsert
from lakegate.operators.quality import (
    check_duplicate_keys,
    check_null_rates,
    first_failure,
    quality_gate,
    reconcile_row_counts,
)
from lakegate.specs import CUSTOMER_EVENTS, CUSTOMER_PROFILE, MERGED_TABLES
from tests.conftest import normalise

KV = "k bigint, v string"


def rows(df):
    return normalise(df.collect())


def test_upsert_replaces_every_copy_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (3, "c"), (3, "c2"), (None, "n")], KV)
    staging = spark.createDataFrame([(1, None), (2, "B"), (4, "D"), (4, "D2"), (None, "N")], KV)
    once = upsert(target, staging, ["k"])
    assert rows(once) == normalise(
        [(1, None), (2, "B"), (3, "c"), (3, "c2"), (4, "D"), (4, "D2"), (None, "n"), (None, "N")]
    )
    twice = upsert(once, staging, ["k"])
    assert twice.count() == 9


def test_composite_key_matching_one_part_stays(spark):
    schema = "a bigint, b bigint, v string"
    target = spark.createDataFrame([(1, 1, "x"), (1, 2, "y"), (None, 1, "z")], schema)
    staging = spark.createDataFrame([(1, 1, "new"), (None, 1, "null part")], schema)
    assert rows(delete_matching(target, staging, ["a", "b"])) == normalise([(1, 2, "y"), (None, 1, "z")])


def test_latest_per_key_orders_by_commit_then_sequence(spark):
    schema = "change_seq bigint, k bigint, v string, commit_ts timestamp_ntz"
    t0 = dt.datetime(2025, 6, 1, 0, 0, 0)
    t1 = dt.datetime(2025, 6, 1, 0, 0, 1)
    df = spark.createDataFrame(
        [
            (1, 7, "old", t1),
            (2, 7, "tie-low", t1),
            (3, 7, "tie-high", t1),
            (9, 7, "early", t0),
            (4, None, "loose", t0),
            (4, None, "loose", t0),  # a re-delivered copy
            (5, None, "loose2", t0),
        ],
        schema,
    )
    out = latest_per_key(df, ["k"])
    assert rows(out.select("change_seq", "v")) == normalise([(3, "tie-high"), (4, "loose"), (5, "loose2")])


batches = st.lists(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.text("ab", max_size=2)), max_size=6),
    min_size=1,
    max_size=4,
)


@settings(max_examples=15, deadline=None)
@given(base=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.text("xy", max_size=2)), max_size=6), staged=batches)
def test_replay_equals_upserts_one_after_another(spark, base, staged):
    # one row per non-null key per batch, as staging guarantees
    clean = []
    for b in staged:
        seen, keep = set(), []
        for k, v in b:
            if k is None or k not in seen:
                keep.append((k, v))
                if k is not None:
                    seen.add(k)
        clean.append(keep)
    table = spark.createDataFrame(base, KV)
    expected = table
    for b in clean:
        expected = upsert(expected, spark.createDataFrame(b, KV), ["k"])
    tagged = [(i, k, v) for i, b in enumerate(clean) for k, v in b]
    staged_df = spark.createDataFrame(tagged, "batch int, k bigint, v string")
    assert rows(replay_upserts(table, staged_df, ["k"], "batch")) == rows(expected)


def test_change_counts_per_batch(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (None, "n")], KV)
    staging = spark.createDataFrame([(0, 1, "x"), (0, None, "y"), (1, 3, "z")], "s int, k bigint, v string")
    out = change_counts(target, staging, ["k"], ["s"])
    assert rows(out) == normalise([(0, 2, 2, 1), (1, 0, 1, 0)])


def test_null_rate_threshold_is_inclusive(spark):
    five = spark.createDataFrame([(None,)] * 5 + [(1,)] * 95, "c bigint")
    six = spark.createDataFrame([(None,)] * 6 + [(1,)] * 94, "c bigint")
    assert check_null_rates(five, ["c"], 0.05).first()["passed"] is True
    assert check_null_rates(six, ["c"], 0.05).first()["passed"] is False


def test_duplicate_keys_counts_keys_and_groups_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,), (2,)], "k bigint")
    assert check_duplicate_keys(df, ["k"]).first()["duplicated_keys"] == 2


def _events(spark, data):
    return spark.createDataFrame(data, "customer_id bigint, event_id bigint, event_type string, "
                                       "event_timestamp timestamp_ntz, metadata string")


def _profiles(spark, data):
    return spark.createDataFrame(data, "customer_id bigint, segment string, risk_tier string, "
                                       "created_at timestamp_ntz, updated_at timestamp_ntz")


def test_gate_reports_all_nine_checks_and_the_first_failure(spark):
    ts = dt.datetime(2025, 6, 1)
    events = _events(spark, [(1, 1, "a", ts, None), (1, 1, "b", ts, None)] + [(2, i, "x", ts, None) for i in range(2, 40)])
    staged = {"customer_events": events, "customer_profile": _profiles(spark, [])}
    report = quality_gate(staged, MERGED_TABLES).orderBy("check_order").collect()
    assert [r["check_order"] for r in report] == list(range(1, 10))
    failing = [r["check_order"] for r in report if not r["passed"]]
    assert failing[0] == 5 and 6 in failing
    first = first_failure(quality_gate(staged, MERGED_TABLES)).first()
    assert (first["first_failed_order"], first["first_failed_check"]) == (5, "duplicate_keys")


def test_gate_on_empty_staging_fails_non_empty(spark):
    staged = {"customer_events": _events(spark, []), "customer_profile": _profiles(spark, [])}
    report = {r["check_order"]: r for r in quality_gate(staged, [CUSTOMER_EVENTS, CUSTOMER_PROFILE]).collect()}
    assert report[1]["passed"] is False and report[1]["observed"] == 0.0
    assert report[2]["observed"] == 0.0 and report[2]["passed"] is True


def test_reconcile_boundaries(spark):
    def drop(up, down):
        u = spark.createDataFrame([(1,)] * up, "g int") if up else spark.createDataFrame([], "g int")
        d = spark.createDataFrame([(1,)] * down, "g int") if down else spark.createDataFrame([], "g int")
        return reconcile_row_counts(u, d, ["g"], 0.05).first()["passed"]

    assert drop(100, 95) is True
    assert drop(100, 94) is False
    assert drop(100, 120) is True


def test_strict_casts_and_tidy(spark):
    df = spark.createDataFrame(
        [(" 2025-06-01 ", "12.50", "2025-06-01T02:03:04"), ("2025-02-30", "$12.50", "unknown"),
         ("06/14/2025", "n/a", "2025-06-01 02:03"), ("2024", "1d", None), (None, "-3", "2025-06-01 23:59:59")],
        "d string, a string, t string",
    )
    out = df.select(
        date_or_null(tidy("d")).alias("d"), amount_or_null(tidy("a")).alias("a"), timestamp_or_null(tidy("t")).alias("t")
    ).collect()
    assert out[0]["d"] == dt.date(2025, 6, 1) and out[0]["a"] == 12.5 and out[0]["t"] == dt.datetime(2025, 6, 1, 2, 3, 4)
    assert out[1]["d"] is None and out[1]["a"] is None and out[1]["t"] is None
    assert out[2]["d"] is None and out[2]["a"] is None and out[2]["t"] is None
    assert out[3]["d"] is None and out[3]["a"] is None
    assert out[4]["a"] == -3.0


def test_json_object_check(spark):
    texts = ['{"a":1}', ' {"a":{"b":[1]}} ', '{"a":1', "[1]", '"x"', "{'a':1}", '{"a":1} x', '{"a":1}{"b":2}', "", None]
    # An unclosed string, an object inside a string, and text after a closing bracket.
    texts += ['"{x"', '"{\\"a\\":1}"', '{"a":1}] junk', '{"a":1}, {"b":2}', '{"a":"}] x"}', "\n{}\n"]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = [r[0] for r in df.select(is_json_object("m")).collect()]
    assert got == [True, True, *[False] * 7, None, False, False, False, False, True, True]
