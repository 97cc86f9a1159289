"""Passages of test items in training documents, also when they were edited or paraphrased.

1. *Seeds.*  A passage that scores ``threshold`` keeps some neighbouring words
   of its item next to each other, or with one word between them, wherever it
   was edited; how many at least follows from the item's length.  So all but
   that many of an item's word pairs can be left out, less one: the seeds are
   its rarest pairs, and stock phrases that many texts share make no candidates.
2. *Candidates.*  A bit map of the seeds' hashes, of fixed size, goes to the
   tasks and lets nearly all text pass by; the rest meets the seeds in an
   ordinary join, so a benchmark of any size works (a very large one only lets
   more text through).  Places whose words, in any order, can't reach the
   threshold are passed over.
3. *Alignment.*  Around the seeds of a candidate, the item's words are aligned
   with the document's by Smith-Waterman: a match adds one, a changed, added or
   missing word costs half.  The best sum over the item's length is the score.

Defined results: items and documents that are null or have fewer than three
words match nothing; items with equal words are reported once, under the
smallest id with their number; a repeated document row gives a repeated
result; empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakegate.llm import rolling

SHORTEST = 3
THRESHOLD = 0.5
EDIT = 0.5
MAP_BITS = 26


def item_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per document and test item found in it.

    Columns: the document's id, ``doc`` (hash of id and text), the item's id,
    ``n_items`` with equal words, ``score`` (1: whole and unchanged), the
    ``passage``, and its ``start`` and ``end`` in the text's UTF-8 bytes.
    """
    item_kind = items.schema[item_col].dataType.simpleString()
    worded = items.select(F.col(item_col).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    worded = worded.mapInArrow(_item_words, f"item {item_kind}, words binary, seeds array<long>")
    worded = worded.groupBy("words", "seeds").agg(F.min("item").alias("item"), F.count("*").alias("n_items"))
    worded = worded.select("item", "n_items", "words", F.xxhash64("words").alias("key"), (F.length("words") / 8).cast("int").alias("size"), "seeds")
    pairs = worded.select("key", "size", F.posexplode("seeds").alias("place", "seed"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select(F.xxhash64("id", "text").alias("doc"), "id", "text")
    seeds = _rarest(pairs, texts.select("text"), threshold)
    hits = texts.select("doc", "text").mapInArrow(_hits(_bit_map(seeds)), "seed long, doc long, at long")
    found = seeds.join(hits, "seed").groupBy("doc", "key").agg(
        F.collect_set(F.col("at") - F.col("place")).alias("begins")
    )
    found = found.join(worded.drop("seeds", "size"), "key").groupBy("doc").agg(
        F.collect_list(F.struct("item", "n_items", "words", "begins")).alias("candidates")
    )
    kind = docs.schema[id_col].dataType.simpleString()
    types = [to_arrow_type(t.schema[c].dataType) for t, c in ((docs, id_col), (items, item_col))]
    out = texts.join(found, "doc").mapInArrow(
        _aligned(threshold, *types),
        f"row struct<doc:long,id:{kind}>, item struct<item:{item_kind},n_items:long>, "
        "score double, passage string, start long, end long",
    )
    return out.select(
        F.col("row.id").alias(id_col), "row.doc", F.col("item.item").alias(item_col), "item.n_items",
        "score", "passage", "start", "end",
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` table's items in all ``documents``."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return item_passages(docs, items).drop("doc")


def lasting_pairs(size: int, threshold: float) -> int:
    """How many of an item's neighbouring words stay within two words of each other in any passage that scores enough.

    A changed or missing word parts two pairs for the price of one match and
    one edit; two words added between others part one pair for two edits.
    """
    spare = (1 - threshold) * size + 1e-9
    changed = range(int(spare / (1 + EDIT)) + 1)
    return size - 1 - max(2 * n + int((spare - n * (1 + EDIT)) / (2 * EDIT)) for n in changed)


def _rarest(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Each item's pairs without its most common ones in the texts, of which one less than last may go."""
    sizes = [r["size"] for r in pairs.select("size").distinct().collect()]
    spare = {n: max(0, lasting_pairs(n, threshold) - 1) for n in sizes}
    if not any(spare.values()):
        return pairs.select("key", "place", "seed")
    counts = texts.mapInArrow(_seed_counts(_bit_map(pairs)), "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("key").orderBy(F.coalesce("n", F.lit(0)).desc(), "place")
    ranked = pairs.join(counts, "seed", "left").withColumn("rank", F.row_number().over(order))
    may_go = F.create_map(*(F.lit(x) for item in spare.items() for x in item))[F.col("size")]
    return ranked.where(F.col("rank") > may_go).select("key", "place", "seed")


def _bit_map(seeds: DataFrame) -> np.ndarray:
    """Which of the 2**MAP_BITS values the seeds' low bits take: 8 MB at most, however many there are."""
    low = F.col("seed").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    byte, bit = F.shiftright(low, 3).cast("int"), F.expr("cast(shiftleft(1, cast(seed & 7 as int)) as int)")
    filled = seeds.groupBy(byte.alias("byte")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    bits[filled.column("byte").to_numpy()] = filled.column("bits").to_numpy().astype(np.uint8)
    return bits


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in rolling.slices(batch.column("text"), lower=True):
            found = rolling.words(part)
            own = [found.hashes[a:b] for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True)]
            words, rows = [w.tobytes() for w in own], []
            for w in own:
                near = _pair(w[:-1], w[1:])
                # In three words, the outer two are a pair too: the middle one may be all that was changed.
                near = np.append(near, _pair(w[:1], w[2:])) if len(w) == SHORTEST else near
                rows.append((near if len(w) >= SHORTEST else near[:0]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").slice(part.first, len(part)), pa.array(words, pa.binary()), pa.array(rows, pa.list_(pa.int64()))],
                ["item", "words", "seeds"],
            )


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return rolling.mix(first * np.uint64(3) + second)


def _found(texts: pa.Array, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of words, next to each other or with one between them, that may be seeds: hashes, texts and places."""
    for part in rolling.slices(texts, lower=True):
        found = rolling.words(part)
        row = found.rows()
        for gap in (1, 2):
            hashes = _pair(found.hashes[:-gap], found.hashes[gap:])
            low = hashes & np.uint64((1 << MAP_BITS) - 1)
            hit = bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1
            hit = np.flatnonzero(hit.astype(bool) & (row[:-gap] == row[gap:]))
            yield hashes[hit].view(np.int64), part.first + row[hit], hit - found.offsets[row[hit]]


def _seed_counts(bits: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64), *(hashes for hashes, _, _ in _found(batch.column("text"), bits))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(found), return_counts=True)], ["seed", "n"])

    return run


def _hits(bits: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for hashes, rows, places in _found(batch.column("text"), bits):
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(docs[rows]), pa.array(places)], ["seed", "doc", "at"])

    return run


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: its sum, and the span of ``text`` it covers."""
    n = len(text)
    slope = EDIT * np.arange(n + 1)
    best, origin = np.zeros(n + 1), np.arange(n + 1)
    top, start, end = 0.0, 0, 0
    for word in item:
        step = np.where(text == word, 1.0, -EDIT)
        across, down = best[:-1] + step, best[1:] - EDIT
        new = np.concatenate([[0.0], np.maximum(across, down)])
        source = np.concatenate([[0], np.where(across >= down, origin[:-1], origin[1:])])
        fresh = new <= 0
        new[fresh] = 0
        source[fresh] = np.flatnonzero(fresh)
        # Words added in the text: the best earlier column, less the way from there.
        lifted = new + slope
        reach = np.maximum.accumulate(lifted)
        leader = np.maximum.accumulate(np.where(lifted >= reach, np.arange(n + 1), 0))
        best, origin = reach - slope, source[leader]
        at = int(best.argmax())
        if best[at] > top:
            top, start, end = float(best[at]), int(origin[at]), at
    return top, start, end


def _aligned(threshold: float, id_type: pa.DataType, item_type: pa.DataType):
    schema = pa.schema(
        {
            "row": pa.struct({"doc": pa.int64(), "id": id_type}),
            "item": pa.struct({"item": item_type, "n_items": pa.int64()}),
            "score": pa.float64(),
            "passage": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[dict] = []
            candidates = batch.column("candidates")
            for part in rolling.slices(batch.column("text"), lower=True):
                found = rolling.words(part)
                for i in range(len(part)):
                    row = part.first + i
                    own = slice(found.offsets[i], found.offsets[i + 1])
                    words, starts, ends = (x[own] for x in (found.hashes, found.starts, found.ends))
                    text = None
                    for c in candidates[row].as_py():
                        item = np.frombuffer(c["words"], np.uint64)
                        score, a, b = _best(item, words, c["begins"], threshold * len(item))
                        if score < threshold * len(item):
                            continue
                        # Lower case can change lengths in bytes: find the same words in the text itself.
                        if text is None:
                            original = next(iter(rolling.slices(batch.column("text").slice(row, 1))))
                            text, spans = original.data, rolling.words(original)
                        a_byte, b_byte = int(spans.starts[a]), int(spans.ends[b - 1])
                        rows.append(
                            {
                                "row": {"doc": batch.column("doc")[row].as_py(), "id": batch.column("id")[row].as_py()},
                                "item": {"item": c["item"], "n_items": c["n_items"]},
                                "score": score / len(item),
                                "passage": text[a_byte:b_byte].tobytes().decode(),
                                "start": a_byte,
                                "end": b_byte,
                            }
                        )
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def most(item: np.ndarray, text: np.ndarray) -> float:
    """What the best alignment can't exceed: as if all words that both hold were in order."""
    total = np.append(0, np.cumsum(np.where(np.isin(text, item), 1.0, -EDIT)))
    return min(float((total - np.minimum.accumulate(total)).max()), float(np.isin(item, text).sum()))


def _best(item: np.ndarray, words: np.ndarray, begins: list[int], least: float) -> tuple[float, int, int]:
    """The best alignment over the places where the item may begin, if it reaches ``least``; near ones are tried together."""
    # No more words can have been added than the item has.
    reach = len(item) + 2
    best = (0.0, 0, 0)
    begins = sorted(begins)
    edges = [0, *(i for i in range(1, len(begins)) if begins[i] - begins[i - 1] > reach), len(begins)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        low = max(0, begins[a] - reach)
        text = words[low : begins[b - 1] + len(item) + reach]
        if most(item, text) < max(least, best[0]):
            continue
        score, start, end = align(item, text)
        best = max(best, (score, low + start, low + end))
    return best
