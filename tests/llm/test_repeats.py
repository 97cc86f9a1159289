"""Repeated byte windows and repeated lines against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from lakegate.llm.repeated_lines import drop_repeated_lines
from lakegate.llm.repeated_windows import digest, strip_repeats

SCHEMA = "doc_id long, text string, digit string, spans int, start int"


def brute_windows(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("group_rows", [50_000, 3])
def test_repeated_windows_match_brute_force(spark, group_rows):
    rng = random.Random(7)
    shared = "".join(rng.choice("abcdé \n") for _ in range(60))
    texts = [None, "", "short", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa", shared, shared, shared[5:40] + "tail", "x" + shared[20:]]
    texts += ["".join(rng.choice("ab") for _ in range(rng.randrange(5, 60))) for _ in range(40)]
    texts += [shared[: rng.randrange(10, 60)] + str(i) for i in range(12)]
    rows = [(None if i == 3 else i // 2, t, "a", i, i) for i, t in enumerate(texts)]
    out = digest(strip_repeats(spark, spark.createDataFrame(rows, SCHEMA), length=12, digit=4, group_rows=group_rows))
    want = sorted((str(r[0]), *w) for r, w in zip(rows, brute_windows(texts, 12), strict=True))
    assert sorted((str(r[0]), *r[1:]) for r in map(tuple, out.collect())) == want


def test_repeated_windows_of_nothing(spark):
    assert strip_repeats(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def brute_lines(rows, window=3):
    first, cover = {}, {}
    for key, text in sorted(rows):
        lines = [(i, x.strip(" ")) for i, x in enumerate(text.split("\n")) if x.strip(" ")]
        for i in range(len(lines) - window + 1):
            run = lines[i : i + window]
            if first.setdefault(tuple(x for _, x in run), (key, i)) != (key, i):
                cover.setdefault(key, set()).update(range(run[0][0], run[-1][0] + 1))
    return {k: "\n".join(x for i, x in enumerate(t.split("\n")) if i not in cover.get(k, ())) for k, t in rows}


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice(["a", "b ", "c", "", "long line"]) for _ in range(rng.randrange(9)))) for i in range(60)]
    rows += [(100, "one\ntwo\nthree\nfour"), (101, "zero\none\n\ntwo\nthree"), (102, "one\ntwo")]
    out = drop_repeated_lines(spark.createDataFrame([(*r, "", 1, 1) for r in rows], SCHEMA))
    assert {r.row.doc_id: r.text for r in out.collect()} == brute_lines(rows)


def test_repeated_lines_of_odd_rows(spark):
    rows = [(None, None, "", 1, 1), (1, "a\nb\nc", "x", 1, 1), (1, "a\nb\nc", "x", 1, 1), (2, "a\nb\nc\nd", "", 1, 1)]
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.row.doc_id), r.text, r.n_removed) for r in out) == [
        ("1", "a\nb\nc", 0), ("1", "a\nb\nc", 0), ("2", "d", 3), ("None", None, 0)]
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_white_space_at_line_ends_does_not_count(spark):
    rows = [(1, "a\nb\nc", "", 1, 1), (2, "a\r\n\r\n\tb \r\nc\r\nd\r", "", 1, 1)]
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.row.doc_id: r.text for r in out} == {1: "a\nb\nc", 2: "d\r"}
