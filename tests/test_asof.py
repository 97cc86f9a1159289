"""Bucketed version intervals and as-of lookups equal a brute-force scan."""

from __future__ import annotations

import datetime as dt
import random

from lakegate.operators.asof import as_of, version_intervals
from tests.conftest import normalise

T0 = dt.datetime(2025, 6, 1)


def _made_up_versions(rng):
    rows, seq = [], 0
    for key in (1, 2, 3):
        n = 40 if key == 1 else 4  # key 1 is hot and spans many days
        for _ in range(n):
            seq += 1
            at = T0 + dt.timedelta(hours=rng.randrange(0, 24 * 6))
            rows.append((key, seq, at, f"s{seq}"))
    rows.append((2, 999, rows[-1][2], "tie"))  # same commit time as another version of key 2... or not
    rows.append((3, 1000, rows[-2][2], "tie-3"))
    return rows


def _brute_intervals(rows):
    out = []
    for key in {r[0] for r in rows}:
        vs = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for i, r in enumerate(vs):
            out.append((key, i + 1, r[1], r[3], r[2], vs[i + 1][2] if i + 1 < len(vs) else None))
    return out


def test_version_intervals_match_brute_force(spark):
    rows = _made_up_versions(random.Random(7))
    df = spark.createDataFrame(rows, "k bigint, seq bigint, at timestamp_ntz, v string")
    got = version_intervals(df, "k", "at", ["seq"], ["v"]).select("k", "version", "seq", "v", "valid_from", "valid_to")
    assert normalise(got.collect()) == normalise(_brute_intervals(rows))


def test_as_of_matches_brute_force(spark):
    rng = random.Random(11)
    versions = _made_up_versions(rng)
    facts = [(i, rng.choice((1, 1, 1, 2, 3, 4)), T0 + dt.timedelta(minutes=rng.randrange(-600, 60 * 24 * 7))) for i in range(300)]
    facts.append((999, 2, versions[-2][2]))  # exactly at a version's commit time
    vdf = spark.createDataFrame(versions, "k bigint, seq bigint, at timestamp_ntz, v string")
    fdf = spark.createDataFrame(facts, "id bigint, k bigint, t timestamp_ntz")
    got = as_of(fdf, vdf, "k", "t", "at", ["seq"], ["v"])

    expected = []
    for fid, k, t in facts:
        cands = [r for r in versions if r[0] == k and r[2] <= t]
        best = max(cands, key=lambda r: (r[2], r[1]))[3] if cands else None
        expected.append((fid, k, t, best))
    assert normalise(got.collect()) == normalise(expected)
