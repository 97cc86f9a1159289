"""Fuzzy passages that repeat across documents, by chaining shared seeds.

1. *Seeds.*  A seed is the six-word string with the smallest hash among those
   starting in ``SPREAD`` neighbouring places, so about one word in ten starts
   one and equal passages have equal seeds.
2. *Anchors.*  Each seed's occurrences are joined to one anchor, the first place
   in the document with the smallest hash, never to each other: a passage in a
   third of all documents gives one match per occurrence.  What a document repeats
   is joined to the place before it there, so text that repeats all along is one
   long match.  As all seeds order
   documents alike, the seeds of one passage mostly share their anchor document.
   Where they are common, each may have met a document that holds little else of
   the passage.  So neighbouring common seeds, up to ``MIN_WORDS`` words of them,
   are also joined as one, to an anchor that holds them all.
3. *Chains.*  Matches of one document pair on one diagonal join up to runs, and
   runs are chained in order of both texts: a run adds its seeds, the way to
   the next one costs ``GAP`` per word on either side.  A Fenwick tree over
   the anchor's places finds the best predecessor.
4. *Alignment.*  The words of a chain are compared along its diagonals, changing
   from one to the next where most words agree, and both ends are extended while
   that pays.  A chain that agrees enough is a passage; any other is split where
   its words stop agreeing.  Passages have ``MIN_WORDS`` words or more.

Defined results: texts that are null or shorter than a passage have none; a
passage that a document holds several times is reported at each place, with
the place before it in that document as the other one; rows equal in id and text are one document; whole copies are passages like others; no
documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import rolling
from lakegate.llm.groups import whole_groups
from lakegate.session import work_folder

SEED = 6
SPREAD = 20
GAP = 0.02
REACH = 80
MIN_WORDS = 45
AGREE = 0.8
FIRM = 4
FAR = 20


def fuzzy_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    agree: float = AGREE,
) -> DataFrame:
    """One row per passage of a document that stands elsewhere too, in another document or in the same one.

    Columns: the id, ``start`` and ``end`` of the passage in the text's UTF-8
    bytes, the same of the other document (``other_...``), ``n_words`` and the
    share of them that ``agree``.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select(F.xxhash64("id", "text").alias("doc"), "id", "text")
    # Finding the seeds again for the join costs less than keeping them.
    seeds = texts.select("doc", "text").mapInArrow(_seeds, "seed long, doc long, at int, before int")
    folder = work_folder(docs.sparkSession, "passages")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    place = F.xxhash64("other", "other_at")
    met = kept(_anchored(seeds), "seeds")
    common = met.where("places > 2").select("doc", "at", "seed", "other", "other_at", place.alias("met")).repartition("doc")
    common = common.sortWithinPartitions("doc", "at").mapInArrow(_neighbours, "seed long, doc long, at int, before int, met long")
    further = _anchored(kept(common, "neighbours")).where(place != F.col("met"))
    matches = met.select("doc", "other", "at", "other_at").union(further.select("doc", "other", "at", "other_at"))
    matches = matches.where("doc <> other or at <> other_at").select(F.xxhash64("doc", "other").alias("pair"), "*")
    chains = (
        matches.repartition("pair")
        .sortWithinPartitions("pair", "doc", "other", "at", "other_at")
        .mapInArrow(_chains, "doc long, other long, runs array<int>")
    )

    def once(side: DataFrame) -> DataFrame:
        return side.groupBy("doc").agg(F.collect_list(F.struct("other", "runs")).alias("chains"))

    kind = docs.schema[id_col].dataType.simpleString()
    cut = texts.join(once(chains), "doc").select("doc", "id", "text", "chains")
    cut = cut.mapInArrow(
        _words_of_chains, f"holder {kind}, other long, runs array<int>, low int, words binary, steps binary, sizes binary"
    )
    # The same texts in the same order of columns: Spark shuffles them once for both joins.
    anchored = texts.join(cut.withColumnRenamed("other", "doc"), "doc")
    return (
        anchored.select("doc", "id", "text", "holder", "runs", "low", "words", "steps", "sizes")
        .mapInArrow(
            _compared(min_words, agree),
            f"id {kind}, start long, end long, other_id {kind}, other_start long, other_end long, n_words int, agree double",
        )
        .withColumnsRenamed({"id": id_col, "other_id": f"other_{id_col}"})
    )


def passages_across_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy passages that repeat across the ``documents`` table."""
    return fuzzy_passages(spark.read.parquet(f"{folder}/documents.parquet"))


def _anchored(seeds: DataFrame) -> DataFrame:
    """Seeds that occur several times, each with its anchor and the number of its ``places``."""
    anchors = seeds.groupBy("seed").agg(
        F.min("doc").alias("other"),
        F.expr("min_by(at, doc) filter (where before < 0)").alias("other_at"),
        F.count("*").alias("places"),
    )
    repeat = F.col("before") >= 0
    other = F.when(repeat, F.col("doc")).otherwise(F.col("other"))
    other_at = F.when(repeat, F.col("before")).otherwise(F.col("other_at"))
    return seeds.join(anchors.where("places > 1"), "seed").withColumns({"other": other, "other_at": other_at}).drop("before")


def _before(doc: np.ndarray, seed: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The place before each one where its document has the same seed, or -1; rows are sorted by place."""
    order = np.lexsort((seed, doc))
    same = (doc[order[1:]] == doc[order[:-1]]) & (seed[order[1:]] == seed[order[:-1]])
    out = np.full(len(doc), -1, np.int32)
    out[order[1:][same]] = at[order[:-1][same]]
    return out


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two or more seeds in a row of one document, within ``MIN_WORDS`` words, as one; ``met`` is the first one's anchor.

    Whether a seed is common is the same everywhere, so equal passages have equal rows of seeds.
    Seeds whose anchors lie as near to each other in one document have met a document that holds
    them all, here and wherever else they are neighbours, and are left out.
    """
    for rows in whole_groups(batches, "doc"):
        doc, at, seed, met = (rows.column(c).to_numpy() for c in ("doc", "at", "seed", "met"))
        other, there = (rows.column(c).to_numpy() for c in ("other", "other_at"))
        # How many seeds before each one don't follow their neighbour in the anchor document.
        apart = (other[1:] != other[:-1]) | (there[1:] <= there[:-1]) | (there[1:] - there[:-1] > MIN_WORDS)
        apart = np.append(0, np.cumsum(apart))
        total, first = seed.view(np.uint64), np.arange(len(doc))
        step = 1
        while len(first):
            near = first + step < len(doc)
            first, total = first[near], total[near]
            near = (doc[first + step] == doc[first]) & (at[first + step] + SEED - at[first] <= MIN_WORDS)
            first, total = first[near], total[near]
            total = rolling.mix(total * np.uint64(3) + seed[first + step].view(np.uint64))
            new = apart[first + step] > apart[first]
            i, key = first[new], total[new]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (key.view(np.int64), doc[i], at[i], _before(doc[i], key, at[i]), met[i]))],
                ["seed", "doc", "at", "before", "met"],
            )
            step += 1


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's seeds at all their places."""
    for batch in batches:
        docs = batch.column("doc").to_numpy()
        for part in rolling.slices(batch.column("text"), lower=True):
            found = rolling.words(part)
            hashes, first = rolling.shingles(found, SEED)
            row = np.searchsorted(found.offsets, first, "right") - 1
            chosen = rolling.minimizers(hashes, SPREAD)
            chosen = np.unique(chosen[row[: len(chosen)] == row[len(row) - len(chosen) :]])
            at = (first[chosen] - found.offsets[row[chosen]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[chosen].view(np.int64)),
                    pa.array(docs[part.first + row[chosen]]),
                    pa.array(at),
                    pa.array(_before(row[chosen], hashes[chosen], at)),
                ],
                ["seed", "doc", "at", "before"],
            )


def best_chain(runs: np.ndarray) -> list[int]:
    """The best chain of runs (start, end, other start, other end, seeds), which are sorted by start."""
    return next(best_chains(runs))


def best_chains(runs: np.ndarray) -> Iterator[list[int]]:
    """The best chain of runs, and then each next best one that shares no run with a better one.

    A run can follow one that ends before it in both texts.  The costs of the
    way between them are split between both, so the best predecessor is a
    prefix maximum over ends in the other text, which a Fenwick tree keeps.
    """
    n = len(runs)
    ends = np.sort(runs[:, 3])
    rank = np.searchsorted(ends, runs[:, 3]) + 1
    below = np.searchsorted(ends, runs[:, 2], "right")
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (n + 1)
    score, before = [0.0] * n, [-1] * n
    waiting = iter(np.argsort(runs[:, 1], kind="stable").tolist())
    done = next(waiting, -1)
    for i, (start, _, other, _, seeds) in enumerate(runs.tolist()):
        while done >= 0 and runs[done, 1] <= start:
            value, at = (score[done] + GAP * float(runs[done, 1] + runs[done, 3]), done), int(rank[done])
            while at <= n:
                tree[at] = max(tree[at], value)
                at += at & -at
            done = next(waiting, -1)
        best, at = (-np.inf, -1), int(below[i])
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP * (start + other)
        score[i], before[i] = (seeds + gain, best[1]) if gain > 0 else (seeds, -1)
    seen = [False] * n
    for at in np.argsort(-np.array(score), kind="stable").tolist():
        chain = []
        while at >= 0 and not seen[at]:
            seen[at] = True
            chain.append(at)
            at = before[at]
        if chain and at < 0:
            yield chain[::-1]


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Disjoint chains of each document pair, best first; ``runs`` lists each run's start, end and other start."""
    for rows in whole_groups(batches, "pair"):
        doc, other, at, there = (rows.column(c).to_numpy().astype(np.int64) for c in ("doc", "other", "at", "other_at"))
        # Seeds may have met the same place by themselves and with their neighbours.
        new = np.append(True, np.any([x[1:] != x[:-1] for x in (doc, other, at, there)], axis=0))
        doc, other, at, there = doc[new], other[new], at[new], there[new]
        pair = np.append(True, (doc[1:] != doc[:-1]) | (other[1:] != other[:-1]))
        new = pair.copy()
        new[1:] |= (at[1:] - there[1:] != at[:-1] - there[:-1]) | (np.diff(at) > 1 / GAP)
        head = np.flatnonzero(new)
        last = np.append(head[1:], len(at)) - 1
        runs = np.column_stack([at[head], at[last] + SEED, there[head], there[last] + SEED, last - head + 1])
        group = np.append(np.flatnonzero(pair[head]), len(head))
        out: tuple[list, list, list] = ([], [], [])
        for a, b in zip(group[:-1].tolist(), group[1:].tolist(), strict=True):
            rest = runs[a:b]
            while len(rest):
                used = np.zeros(len(rest), bool)
                # A chain that shares runs with a better one is looked for again among what is left.
                for chain in best_chains(rest) if len(rest) > 1 else [[0]]:
                    if used[chain].any():
                        continue
                    for column, value in zip(out, (doc[head[a]], other[head[a]], rest[chain, :3].ravel()), strict=True):
                        column.append(value)
                    used[chain] = True
                    # What a chain spans is compared word by word, so runs inside it are done too,
                    # but a long way between two of its runs can hold a passage from elsewhere.
                    starts, ends = rest[chain, 0], rest[chain, 1]
                    far = np.flatnonzero(starts[1:] - ends[:-1] >= FAR)
                    for low, high in zip(starts[np.append(0, far + 1)], ends[np.append(far, len(chain) - 1)], strict=True):
                        inside = slice(*np.searchsorted(rest[:, 0], [low, high]))
                        used[inside] |= rest[inside, 1] <= high
                rest = rest[~used]
        yield pa.RecordBatch.from_arrays(
            [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.list_(pa.int32()))],
            ["doc", "other", "runs"],
        )


def _located(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each row with its words' hashes and their places in the text's bytes."""
    for part in rolling.slices(batch.column("text")):
        lowered = next(rolling.slices(batch.column("text").slice(part.first, len(part)), lower=True, limit=1 << 62))
        found, low = rolling.words(part), rolling.words(lowered)
        for i in range(len(part)):
            own = slice(found.offsets[i], found.offsets[i + 1])
            begin = part.offsets[i]
            yield part.first + i, low.hashes[own], found.starts[own] - begin, found.ends[own] - begin


def _packed(values: np.ndarray) -> bytes:
    """Numbers in two bytes each where all fit, else in eight."""
    return values.astype(np.uint16 if not len(values) or values.max() < 1 << 16 else np.int64).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, np.uint16 if len(data) == 2 * n else np.int64).astype(np.int64)


def _words_of_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(7)]
        size = 0
        names = ["holder", "other", "runs", "low", "words", "steps", "sizes"]
        types = [batch.schema.field("id").type, pa.int64(), pa.list_(pa.int32()), pa.int32(), *[pa.binary()] * 3]
        for row, hashes, starts, ends in _located(batch):
            for chain in batch.column("chains")[row].as_py():
                low = max(0, chain["runs"][0] - REACH)
                high = chain["runs"][-2] + REACH
                words = hashes[low:high].astype(np.uint32).tobytes()
                places = [_packed(np.diff(starts[low:high], prepend=0)), _packed((ends - starts)[low:high])]
                values = (batch.column("id")[row].as_py(), chain["other"], chain["runs"], low, words, *places)
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
                size += 3 * len(words)
            if size > 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
                columns, size = [[] for _ in range(7)], 0
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def align(a: np.ndarray, b: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, int]:
    """Two word sequences side by side, along a chain's runs (start, end, start in ``b``) and ``REACH`` words around.

    Returns each column's place in ``a`` and in ``b`` and whether the words
    agree, and the columns where the runs begin and end.  A column of a word
    that only one side has does not agree.
    """
    diagonals = runs[:, 0] - runs[:, 2]

    def along(diagonal: int, start: int, end: int) -> np.ndarray:
        return a[start:end] == b[start - diagonal : end - diagonal]

    first, last = diagonals[0], diagonals[-1]
    low = max(0, first, runs[0, 0] - REACH)
    high = min(len(a), len(b) + last, runs[-1, 1] + REACH)
    if len(runs) == 1:
        in_a = np.arange(low, high)
        return in_a, in_a - first, along(first, low, high), int(runs[0, 0] - low), int(runs[0, 1] - low)
    # Stretches of both sides: start in a, start in b, length, and whether they are one-sided.
    parts, at = [], low
    for i in range(len(runs) - 1):
        gap, until = runs[i, 1], runs[i + 1, 0]
        more = int(diagonals[i + 1] - diagonals[i])
        skip = max(0, more)
        # Change the diagonal where most words agree; words that only ``a`` has are left out there.
        room = until - gap - skip
        this = np.append(0, np.cumsum(along(diagonals[i], gap, gap + room)))
        following = np.append(np.cumsum(along(diagonals[i + 1], gap + skip, until)[::-1])[::-1], 0)
        change = gap + int((this + following).argmax())
        parts.append((at, at - diagonals[i], change - at, 1, 1))
        if more:
            parts.append((change, change - diagonals[i], abs(more), int(more > 0), int(more < 0)))
        at = change + skip
    parts.append((at, at - last, high - at, 1, 1))
    in_a, in_b = (np.concatenate([p[k] + p[3 + k] * np.arange(p[2]) for p in parts]) for k in (0, 1))
    same = np.concatenate([a[p[0] : p[0] + p[2]] == b[p[1] : p[1] + p[2]] if p[3] and p[4] else np.zeros(p[2], bool) for p in parts])
    return in_a, in_b, same, int(runs[0, 0] - low), len(same) - int(high - runs[-1, 1])


def longest(same: np.ndarray, agree: float) -> tuple[int, int]:
    """The longest stretch of which at least ``agree`` is true."""
    total = np.append(0, np.cumsum(same - agree))
    start = np.searchsorted(-np.minimum.accumulate(total), -total - 1e-9)
    end = int((np.arange(len(total)) - start).argmax())
    return int(start[end]), end


def compare(
    a: np.ndarray, b: np.ndarray, runs: np.ndarray, min_words: int, agree: float
) -> list[tuple[int, int, int, int, int]]:
    """The passages along a chain's runs (start, end, start in ``b``) in two word sequences.

    Each has its span in ``a``, its span in ``b``, and how many words agree.
    A chain that agrees enough is one passage.  Any other is split where its
    words stop agreeing: its longest stretch that agrees enough is one, and
    what is left on either side is searched again.
    """
    in_a, in_b, same, start, end = align(a, b, runs)
    if same.sum() < agree * min_words:
        return []

    def stretch(same: np.ndarray) -> int:
        """How far to go on while words mostly agree."""
        gain = np.cumsum(np.where(same, 1.0, -2.0))
        return int(gain.argmax()) + 1 if len(gain) and gain.max() > 0 else 0

    def passage(low: int, start: int, end: int, high: int) -> tuple[int, int, tuple[int, int, int, int, int] | None]:
        """From ``start`` to ``end`` and on to both sides, if that is long enough and agrees."""
        start, end = start - stretch(same[low:start][::-1]), end + stretch(same[end:high])
        here = int(in_a[start]), int(in_a[end - 1]) + 1, int(in_b[start]), int(in_b[end - 1]) + 1
        n, size = int(same[start:end].sum()), max(here[1] - here[0], here[3] - here[2])
        return start, end, (*here, n) if here[1] - here[0] >= min_words and n >= agree * size - 1e-9 else None

    whole = passage(0, start, end, len(same))[2]
    if whole:
        return [whole]
    # Where a few words in a row agree: unrelated text rarely does along one diagonal.
    firm = np.convolve(same, np.ones(FIRM, int))[FIRM - 1 :] == FIRM
    found, waiting = [], [(0, len(same))]
    while waiting:
        low, high = waiting.pop()
        start, end = longest(same[low:high], agree)
        if end - start < min_words:
            continue
        start, end = low + start, low + end
        core = start + np.flatnonzero(firm[start : end - FIRM + 1])
        first, last = (core[0], core[-1] + FIRM) if len(core) else start + np.flatnonzero(same[start:end])[[0, -1]] + [0, 1]
        start, end, here = passage(start, first, last, end)
        if here:
            found.append(here)
        waiting += [(low, start), (end, high)]
    return sorted(found)


def _compared(min_words: int, agree: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            previous, located = None, None
            for i in range(batch.num_rows):
                doc = batch.column("doc")[i].as_py()
                if doc != previous:
                    previous, located = doc, next(_located(batch.slice(i, 1)))
                    hashes = located[1].astype(np.uint32)
                _, _, starts, ends = located
                words = np.frombuffer(batch.column("words")[i].as_py(), np.uint32)
                runs = np.array(batch.column("runs")[i].as_py(), np.int64).reshape(-1, 3)
                runs[:, :2] -= batch.column("low")[i].as_py()
                passages = compare(words, hashes, runs, min_words, agree)
                if not passages:
                    continue
                steps, sizes = (_unpacked(batch.column(c)[i].as_py(), len(words)) for c in ("steps", "sizes"))
                a_starts = np.cumsum(steps)
                a_ends = a_starts + sizes
                for a, b, c, d, same in passages:
                    rows.append(
                        (batch.column("holder")[i].as_py(), int(a_starts[a]), int(a_ends[b - 1]), batch.column("id")[i].as_py(),
                         int(starts[c]), int(ends[d - 1]), b - a, same / max(b - a, d - c))
                    )
            kind = batch.schema.field("id").type
            types = [kind, pa.int64(), pa.int64(), kind, pa.int64(), pa.int64(), pa.int32(), pa.float64()]
            names = ["id", "start", "end", "other_id", "other_start", "other_end", "n_words", "agree"]
            columns = list(zip(*rows, strict=True)) or [()] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run
