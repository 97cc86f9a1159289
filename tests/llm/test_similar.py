"""Near-copies of texts and vectors, and passages of test items, against brute-force versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakegate.llm.groups import components
from lakegate.llm.leaked_items import align, item_passages, most
from lakegate.llm.similar_texts import TREES, linked_sets, recall_reached, share_met, similar_texts
from lakegate.llm.similar_vectors import encode, estimate, similar_vectors

DOCS = "doc_id long, text string, doc string, class int, words int"


def reach(nodes, links):
    """The smallest node reachable from each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingle_set(text, size=5):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def changed_copy(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_rows", [2000, 3])
def test_similar_texts_match_brute_force(spark, block_rows):
    rng = random.Random(11)
    texts = ["", None, "one two", "One, two!", "three", "a b c d e", "a b c d e f"]
    for _ in range(8):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(40, 200))]
        texts += [changed_copy(rng, words, rng.randrange(4)) for _ in range(rng.randrange(1, 9))]
    rows = [(i, t, "x", 1, 1) for i, t in enumerate(texts)]
    sets = [shingle_set(t) for t in texts]
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and len(a & b) >= 0.8 * len(a | b)
    ]
    least = reach(range(len(texts)), links)
    want = {i: (sum(i in x for x in links), least[i], least[i] == i) for i in least}
    found = similar_texts(spark, spark.createDataFrame(rows, DOCS), block_rows=block_rows).collect()
    assert {r["doc_id"]: (r["n_links"], r["component_id"], r["first"]) for r in found} == want


def test_similar_texts_of_odd_rows(spark):
    text = "some words that are in every row of this table"
    rows = [(None, text, "", 1, 1), (5, text, "", 1, 1), (5, text, "", 1, 1), (None, None, "", 1, 1), (7, "", "", 1, 1)]
    found = similar_texts(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r["doc_id"]), r["n_links"], str(r["component_id"]), r["first"]) for r in found) == [
        ("5", 2, "5", True), ("5", 2, "5", True), ("7", 0, "7", True), ("None", 0, "None", True), ("None", 2, "5", False)]
    assert similar_texts(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_large_group_of_near_copies_needs_little_memory():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 2**63, 200).astype(np.uint64)
    sets = [np.unique(np.where(rng.random(200) < 0.02, rng.integers(0, 2**63, 200).astype(np.uint64), text)) for _ in range(4000)]
    offsets, rows = np.append(0, np.cumsum([len(s) for s in sets])), np.arange(4000)
    tracemalloc.start()
    links, label = linked_sets(np.concatenate(sets), offsets, np.ones(4000, np.int64), rows, rows, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6 and not label.any()
    for i in (0, 1234, 3999):
        shared = np.array([len(np.intersect1d(sets[i], s)) for s in sets])
        near = shared >= 0.8 * (len(sets[i]) + np.diff(offsets) - shared)
        assert links[i] == near.sum() - 1


def test_prefixes_shorten_until_the_recall_is_reached(spark):
    def reached(similarities, depth, threshold=0.8):
        links = [(i, i - 1, float(x)) for i, x in enumerate(similarities)]
        return recall_reached(spark.createDataFrame(links, "a long, b long, weakest double"), depth, threshold)

    assert share_met(0.8, 5) < 0.9995 < share_met(0.8, 4)
    # Copies that are nearly equal are found by whole labels, those near the threshold only by shorter prefixes.
    assert reached([0.95] * 50, 5) > 0.9995
    assert reached([0.8] * 50, 5) < 0.9995 < reached([0.8] * 50, 4)
    assert reached([], 5) == pytest.approx(share_met(0.8, 5))
    assert reached([0.5] * 50, 4, 0.5) < 0.9995 < reached([0.5] * 50, 1, 0.5)


def test_share_of_texts_that_meet():
    rng = np.random.default_rng(1)
    for depth in (3, 5):
        hit = (rng.random((20_000, TREES, depth)) < 0.6).all(2).any(1).mean()
        assert hit == pytest.approx(share_met(0.6, depth), abs=0.02)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (130, 129)]
    found = {r["node"]: r["component"] for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in reach({x for p in links for x in p}, links).items() if n != 200}


VECTORS = "vec_id long, embedding array<double>, label int, class string, vector int"


@pytest.mark.parametrize("block_rows", [2000, 4])
def test_similar_vectors_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    rows = []
    for size in (16, 3):
        for _ in range(12):
            centre = rng.standard_normal(size)
            for _ in range(int(rng.integers(1, 7))):
                near = centre + rng.standard_normal(size) * np.linalg.norm(centre) * 0.12 / math.sqrt(size)
                rows.append(((near * rng.uniform(0.5, 2)).tolist(), int(rng.integers(2))))
    same = [1.0, 2.0, 3.0]
    rows += [(same, 0), (same, 0), (same, 1), (same, None), ([2.0, 4.0, 6.0], 0), ([0.0] * 3, 0), ([0.0] * 3, 0), (None, 0), ([], 0)]
    rows += [([1.0, None, 2.0], 0), ([1.0, math.nan, 2.0], 0), ([math.inf, 1.0, 1.0], 0)]

    def unit(vector, label):
        if label is None or not vector or None in vector or not all(map(math.isfinite, vector)) or not any(vector):
            return None
        return np.array(vector) / np.linalg.norm(vector)

    units = [unit(*r) for r in rows]
    links = [
        (i, j)
        for i, a in enumerate(units)
        for j, b in enumerate(units[:i])
        if a is not None and b is not None and rows[i][1] == rows[j][1] and len(a) == len(b) and a @ b >= 0.98
    ]
    assert len(links) > 30
    least = reach(range(len(rows)), links)
    table = spark.createDataFrame([(i, *r, "", 1) for i, r in enumerate(rows)], VECTORS)
    found = similar_vectors(spark, table, block_rows=block_rows).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        i: (sum(i in x for x in links), least[i], least[i] == i) for i in least
    }


def test_similar_vectors_of_nothing(spark):
    assert similar_vectors(spark, spark.createDataFrame([], VECTORS)).count() == 0


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(4)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 20_000, 64)))
    b = 0.8 * a + 0.6 * b
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    _, codes, factors = encode(a)
    about, error = estimate(codes, factors, encode(b)[0])
    off = about - (a * b).sum(1)
    assert abs(off.mean()) < 0.005 and (np.abs(off) <= error).mean() > 0.999


def test_edited_test_items_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(5)

    def word():
        return f"{rng.choice('abcdefgh')}{min(int(rng.expovariate(0.01)), 3000)}"

    items = [[word() for _ in range(rng.randrange(15, 50))] for _ in range(30)]

    def filler(n):
        return " ".join(word() for _ in range(n))

    docs, leaks = [], {}
    for i in range(200):
        text = filler(300)
        if i % 4 == 0:
            item = i // 4 % 30
            text += ". " + changed_copy(rng, items[item], len(items[item]) // 8).capitalize() + ", " + filler(rng.randrange(100))
            leaks[i] = item
        docs.append((i, text, "", 1, 1))
    docs += [(None, None, "", 1, 1), (900, "", "", 1, 1)]
    table = [(i, " ".join(x), "") for i, x in enumerate(items)] + [(77, " ".join(items[3]), ""), (78, None, ""), (79, "a b", "")]
    found = item_passages(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(table, "item_id long, text string, doc string")
    ).collect()
    assert {r["doc_id"]: r["item_id"] for r in found} == leaks
    for r in found:
        assert docs[r["doc_id"]][1].encode()[r["start"] : r["end"]].decode() == r["passage"]
        assert r["n_items"] == (2 if r["item_id"] == 3 else 1)


def test_test_items_are_found_by_the_few_seeds_that_edits_leave(spark):
    rng = random.Random(6)
    item = [f"w{i}" for i in range(40)]
    docs = []
    for i in range(12):
        # Made-up leaks: every fourth word is another one.
        leak = [f"x{rng.randrange(9999)}" if k % 4 == 3 else w for k, w in enumerate(item)]
        docs.append((i, " ".join(["before"] * i + leak + ["after"] * 30), "", 1, 1))
    docs.append((50, "a text that shares w4 w5 w6 only", "", 1, 1))
    table = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = item_passages(spark.createDataFrame(docs, DOCS), table).collect()
    assert {r["doc_id"] for r in found} == set(range(12))


def test_test_items_match_brute_force(spark):
    rng = random.Random(12)

    def filler(n):
        return [f"w{rng.randrange(60)}" for _ in range(n)]

    items = [filler(rng.randrange(3, 25)) for _ in range(40)]
    docs = [filler(60) for _ in range(150)]
    for text in docs:
        # Made-up leaks: words changed, left out and added at random, or every third word changed.
        leak, often = [], rng.choice([0.1, 0.3, 0.5])
        for k, word in enumerate(rng.choice(items)):
            edit = rng.random() < often if often < 0.5 else k % 3 == 2
            kind = rng.randrange(3) if often < 0.5 else 0
            leak += [[f"x{k}"], [], [word, f"x{k}", f"y{k}"]][kind] if edit else [word]
        text[30:30] = leak

    def score(item, text):
        codes = {w: i for i, w in enumerate({*item, *text})}
        return align(*(np.array([codes[w] for w in x]) for x in (item, text)))[0] / len(item)

    want = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if score(item, text) >= 0.5}
    found = item_passages(
        spark.createDataFrame([(i, " ".join(d), "", 1, 1) for i, d in enumerate(docs)], DOCS),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"),
    )
    assert len(want) > 100 and {(r["doc_id"], r["item_id"]) for r in found.collect()} == want


def test_bound_of_an_alignment_holds():
    rng = np.random.default_rng(2)
    for _ in range(200):
        item, text = rng.integers(0, 12, 15), rng.integers(0, 20, 40)
        assert align(item, text)[0] <= most(item, text)


def test_test_items_in_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b c d e", "", 1, 1)], DOCS)
    assert item_passages(docs, one.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert item_passages(one, items).count() == 0
