"""Toxicity learnt without clean examples, judged on held-out labels.  All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from lakegate.llm import toxicity

DOCS = "doc_id long, text string, row string, score int"


def made_up(rng: random.Random, toxic: bool, size: int) -> str:
    """Plain words, with two stand-ins for insults in toxic texts."""
    words = [f"word{rng.randrange(2000)}" for _ in range(size)]
    for _ in range(2 * toxic):
        words[rng.randrange(size)] = rng.choice(["grobnik", "grobniks", "flumpish"])
    return " ".join(words)


def test_toxic_texts_are_told_from_clean_ones_without_clean_examples(spark):
    rng = random.Random(3)
    sample = [(made_up(rng, True, rng.randrange(5, 200)), True) for _ in range(200)]
    sample += [(made_up(rng, rng.random() < 0.2, rng.randrange(5, 200)), False) for _ in range(1000)]
    model = toxicity.learn(spark.createDataFrame(sample, "text string, toxic boolean"), prior=0.2)
    want = [i % 3 == 0 for i in range(300)]
    docs = [(i, made_up(rng, toxic, rng.randrange(5, 3000)), "", 1) for i, toxic in enumerate(want)]
    odd = [(None, None, None, None), (500, "", "", 1), (501, "A GROBNIK " * 3, "", 1), (501, "A GROBNIK " * 3, "", 1)]
    found = toxicity.with_score(spark.createDataFrame(docs + odd, DOCS), model).collect()
    assert [tuple(r["row"]) for r in found] == docs + odd
    right = [(r["score"] >= toxicity.ACCEPT) == toxic for r, toxic in zip(found, want, strict=False)]
    assert sum(right) / len(right) > 0.97
    empty, also_empty, one, same = (r["score"] for r in found[300:])
    assert empty == also_empty < 0.5 and one == same > toxicity.ACCEPT
    assert toxicity.with_score(spark.createDataFrame([], DOCS), model).count() == 0
    with pytest.raises(ValueError, match="unlabelled"):
        toxicity.learn(spark.createDataFrame(sample[:3], "text string, toxic boolean"), prior=0.2)


def test_risk_that_falls_below_zero_is_not_followed():
    # Every row has a feature of its own, so weights could separate all rows for nothing.
    n = 60
    toxic = np.arange(n) < 20
    weights, bias = toxicity.fit(np.arange(n), np.arange(n), toxic, n, prior=0.3, rounds=500, decay=0.0)
    loss_as_clean = np.logaddexp(0, weights + bias)
    assert loss_as_clean[~toxic].mean() - 0.3 * loss_as_clean[toxic].mean() > -0.05


def test_toxicity_of_held_out_documents(spark, folder_of_labelled_texts):
    found = toxicity.documents_by_toxicity(spark, folder_of_labelled_texts).collect()
    assert len(found) == 1500
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in found)
    held = [r["predicted"] == (r["doc_id"] % 5 == 0) for r in found if r["held_out"]]
    assert len(held) > 300 and sum(held) / len(held) > 0.95


@pytest.fixture
def folder_of_labelled_texts(spark, tmp_path):
    """Tables of documents, every fifth of them toxic, and of labels for two thirds of them."""
    rng = random.Random(8)
    docs = [(i, made_up(rng, i % 5 == 0, rng.randrange(5, 100))) for i in range(1500)]
    labels = [(i, int(i % 5 == 0)) for i in range(1500) if i % 3] + [(1, None), (None, 1), (2, 7)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)
