"""Members over time against exact sets, and the extract's keys against Python's own."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakegate.functions.secret import keyed_hash
from lakegate.jobs import claim_studies, claims
from lakegate.sources.tables import read_table
from tests.conftest import data_dir, normalise


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_matches_exact_sets(spark, folder):
    active = defaultdict(set)
    for day, member in read_table(spark, data_dir(folder), "claim_records").select("run_date", "member_id").collect():
        if member and member.strip():
            active[day].add(member.strip())

    def members(last, n):
        return set().union(*(active[last - dt.timedelta(days=i)] for i in range(n)))

    found = claim_studies.member_retention(spark, data_dir(folder)).collect()
    assert len(found) == 180
    for day, n, *counts in found:
        now, before = members(day, n), members(day - dt.timedelta(days=n), n)
        for got, want in zip(counts, (now, now & before, before - now), strict=True):
            assert abs(got - len(want)) <= 0.03 * len(now | before)


def test_a_stored_day_is_replaced_alone(spark, tmp_path):
    schema = "run_date date, member_id string"
    days = [dt.date(2025, 6, d) for d in (1, 2)]
    claim_studies.store_member_sketches(spark.createDataFrame([(days[0], "a"), (days[1], "b")], schema), str(tmp_path))
    claim_studies.store_member_sketches(spark.createDataFrame([(days[1], m) for m in ("a", " a", "c", "", None)], schema), str(tmp_path))
    found = claim_studies.retention(spark.read.parquet(str(tmp_path)), spark.createDataFrame([(d,) for d in days], "run_date date"), (1,))
    assert sorted(map(tuple, found.collect())) == [(days[0], 1, 1.0, 0.0, 0.0), (days[1], 1, 2.0, 1.0, 0.0)]


def test_extract_keeps_links_and_intervals(spark):
    root = data_dir("sf0.001")
    fact = claims.fact_rows(spark, root).collect()
    one, same, other = (claim_studies.claims_research_extract(spark, root, s) for s in ("made-up secret", "made-up secret", None))
    assert normalise(one.collect()) == normalise(same.collect()) and one.count() == len(fact)
    assert not {r[0] for r in one.collect()} & {r[0] for r in other.collect()} - {None}

    key = hashlib.sha256(b"id:made-up secret").digest()
    names = {v: v and hmac.new(key, v.encode(), "sha256").hexdigest() for r in fact for v in r[:3]}
    moves = defaultdict(set)
    want = [[*(names[v] for v in r[:3]), *r[4:8]] for r in fact]
    assert normalise([[*r[:3], *r[4:]] for r in one.collect()]) == normalise(want)
    dates, moved = defaultdict(list), defaultdict(list)
    for r in fact:
        dates[names[r["member_id"]]].append(r["service_date"])
    for r in one.collect():
        moved[r["member_key"]].append(r["service_date"])
    for member, days in dates.items():
        if member is None:
            assert set(moved[None]) == {None}
            continue
        before, after = (sorted(d for d in x if d) for x in (days, moved[member]))
        assert len(before) == len(after)
        moves[member] = {(a - b).days for a, b in zip(before, after, strict=True)}
        assert len(moves[member]) <= 1 and all(1 <= m <= 365 for m in moves[member])
    assert len(set().union(*moves.values())) > 20


def test_keyed_hash_of_nothing(spark):
    row = spark.range(1).select(keyed_hash(F.lit(None).cast("string"), "s", "id"), keyed_hash(F.lit(""), "s", "id")).first()
    assert row[0] is None and len(row[1]) == 64
