"""Vectorised hashes of byte windows, words and word shingles over Arrow text columns.

Texts are taken in slices of about ``SLICE`` bytes, so a task needs memory
for one slice (or for its longest single text), however large its batches
are.  All hashes depend on content alone: equal strings hash alike in every
task, partition and run.

A string ``s`` hashes to the sum of ``code[s[i]] * BASE**i`` modulo 2**64,
with a random 64-bit code per byte value.  One running sum over a slice then
gives the hash of any of its substrings in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_CODE = np.random.default_rng(20250601).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``n``; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE + 4096)
        have = np.full(size, base & (2**64 - 1), np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Slice:
    """Some consecutive texts of a column: rows ``first`` onwards, as bytes end to end."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, lower: bool = False, limit: int = SLICE) -> Iterator[Slice]:
    """The column's texts in slices; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    for at in range(0, len(column), 1000):
        part = column.slice(at, 1000)
        texts = pc.fill_null(part.cast(pa.large_string()), "")
        if lower:
            texts = pc.utf8_lower(texts)
        _, ends, data = texts.buffers()
        offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            cut = offsets[row : end + 1]
            yield Slice(at + row, data[cut[0] : cut[-1]], cut - cut[0])
            row = end


def running_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``hash_between`` reads substring hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings from ``starts`` to ``ends``."""
    back = powers(pow(_BASE, -1, 2**64), len(sums))
    return mix((sums[ends] - sums[starts]) * back[starts])


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes that start at each position where so many follow."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((sums[length:] - sums[:n]) * powers(pow(_BASE, -1, 2**64), n))


@dataclass
class Words:
    """The words of a slice: byte spans, hashes, and each text's first word (and one end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """The text, counted within the slice, of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def words(part: Slice) -> Words:
    """Words are longest runs of letters, digits and bytes beyond ASCII, within one text."""
    inside = _WORD_BYTE[part.data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(inside))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = hash_between(running_sums(part.data), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, part.offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one text, and the first word of each."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + found.hashes[i : i + n]
    left = np.repeat(found.offsets[1:], np.diff(found.offsets))[:n] - np.arange(n)
    whole = np.flatnonzero(left >= size)
    return mix(total[whole]), whole


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive hashes, the position of the smallest (the first of equal ones)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    # Positions ride in the low 32 bits, so one minimum finds both.  The same
    # bits decide everywhere, so equal stretches have their minima at equal places.
    best = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        best = np.minimum(best[: len(best) - step], best[step:])
        done += step
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
