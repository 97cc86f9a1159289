"""Whitening of vectors by principal components that do not depend on rounding.

Entries are rounded down to integers (``SCALE`` steps a unit), so sums,
products and the scatter matrix are exact in whatever order tasks add them up.
From there on:

1. tasks work out the characteristic polynomial of the scatter modulo many
   primes, through its Hessenberg form, and Chinese remaindering joins them
   into the exact integer polynomial;
2. its roots, the eigenvalues, are all real, so counting sign changes of
   shifted coefficients tells exactly how many lie beyond a point, and
   halving intervals finds each to ``DIGITS`` digits;
3. inverse iteration, with as many digits, finds the null space that belongs
   to each root: the components, accurate to the last bit of a double even
   where eigenvalues nearly coincide.

The driver holds only the matrix, of the vectors' dimension squared; vectors
are read in tasks and never shuffled.

Defined results: vectors that are null or hold null or non-finite entries are
left out, as are vectors of another length than most (of equally common
lengths the shorter one counts); entries are held within +-2**34.  Components
without any variance are left out, so rank-deficient data, or a single vector,
have fewer; no vectors give no rows.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 64
COMPONENTS = 32
#: Significant digits of eigenvalues and components while they are worked out.
DIGITS = 60
#: Entries are cut to this size after scaling; products then fit the sums' 38 digits.
_LARGEST = 1 << 40
_LIMB = 18
_OUT = "component int, n long, deviation decimal(38,0), whitened double, explained double"


@dataclass
class Whitening:
    """Number of vectors, their sums, and unit components with their eigenvalues of the covariance."""

    n: int
    sums: list[int]
    components: np.ndarray
    values: np.ndarray
    trace: float

    def apply(self, entries: np.ndarray) -> np.ndarray:
        """Whitened coordinates of integer vectors, one row each."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((entries - whole) - rest) @ (self.components / np.sqrt(self.values)[:, None]).T


def entries(vectors: pa.Array, size: int) -> np.ndarray:
    """Integer entries of vectors of ``size`` finite numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).clip(-_LARGEST, _LARGEST).astype(np.int64).reshape(-1, size)


def _usable(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` exactly, as Python integers: parts of few bits are multiplied as doubles without rounding."""
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for at in range(0, len(x), 1 << 16):
        rest, parts = x[at : at + (1 << 16)], []
        while True:
            if np.abs(rest).max(initial=0) < 1 << _LIMB:
                parts.append(rest.astype(np.float64))
                break
            parts.append((rest & (1 << _LIMB) - 1).astype(np.float64))
            rest = rest >> _LIMB
        for i, a in enumerate(parts):
            for j, b in enumerate(parts):
                total += (a.T @ b).astype(np.int64).astype(object) << _LIMB * (i + j)
    return total


def scatter(rows: DataFrame, vector_col: str, size: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sums of entries, and n squared times their covariance, all exact."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A leading 1 in each vector counts the rows and adds up the entries along the way.
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = entries(batch.column(0), size)
            total += products(np.hstack([np.ones((len(x), 1), np.int64), x]))
        for i in range(size + 1):
            cells = pa.array([Decimal(int(v)) for v in total[i, i:]], pa.decimal128(38, 0))
            where = pa.array(np.arange(i, size + 1) + i * (size + 1), pa.int32())
            yield pa.RecordBatch.from_arrays([where, cells], ["cell", "total"])

    cells = rows.select(vector_col).mapInArrow(sums, "cell int, total decimal(38,0)").groupBy("cell").agg(F.sum("total").alias("total"))
    whole = np.zeros((size + 1, size + 1), object)
    for cell, total in cells.collect():
        i, j = divmod(cell, size + 1)
        whole[i, j] = whole[j, i] = int(total)
    n, first = int(whole[0, 0]), whole[0, 1:]
    return n, [int(s) for s in first], n * whole[1:, 1:] - np.outer(first, first)


def primes(bits: int) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` bits."""
    small = [p for p in range(3, 46342, 2) if all(p % q for q in range(3, math.isqrt(p) + 1, 2))]
    found, high, have = [], 1 << 31, 0.0
    while have <= bits:
        low = high - (1 << 16)
        sieve = np.ones(1 << 16, bool)
        sieve[::2] = False
        for p in small:
            sieve[-low % p :: p] = False
        for p in (np.flatnonzero(sieve)[::-1] + low).tolist():
            found.append(p)
            have += math.log2(p)
            if have > bits:
                break
        high = low
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial modulo a prime, lowest power first, through the Hessenberg form."""
    h, size = matrix.astype(np.int64) % p, len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        times = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - times[:, None] * h[k + 1] % p) % p
        # Products are below 2**62, so they are reduced before they are added up.
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * times % p).sum(1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - h[k, k] * found[k] % p) % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            if not below:
                break
            found[k + 1] = (found[k + 1] - int(h[i, k]) * below % p * found[i] % p) % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest power first, of a symmetric integer matrix without negative eigenvalues."""
    size = len(matrix)
    mean = sum(int(matrix[i, i]) for i in range(size)) // size + 1
    # No coefficient is larger than if all eigenvalues were equal.
    bits = max(math.log2(math.comb(size, k)) + k * math.log2(mean) for k in range(size + 1)) + 2
    moduli = primes(math.ceil(bits))
    cells = [[int(v) for v in row] for row in matrix]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(np.array([[v % p for v in row] for row in cells]), p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f.tolist() for f in found], pa.list_(pa.int64()))], ["p", "rest"])

    parts = spark.createDataFrame(pa.table({"p": pa.array(moduli, pa.int64())})).repartition(min(len(moduli), 64))
    rests = parts.mapInArrow(each, "p long, rest array<long>").toArrow()
    product = math.prod(moduli)
    total = [0] * (size + 1)
    for p, rest in zip(rests.column("p").to_pylist(), rests.column("rest").to_pylist(), strict=True):
        others = product // p
        unit = others * pow(others, -1, p)
        total = [t + r * unit for t, r in zip(total, rest, strict=True)]
    total = [t % product for t in total]
    return [t - product if t > product // 2 else t for t in total]


def roots_above(polynomial: list[int], at: int, halvings: int) -> int:
    """How many roots, repeated ones included, exceed ``at / 2**halvings``, of a polynomial with real roots only."""
    size = len(polynomial) - 1
    moved = [c << halvings * (size - i) for i, c in enumerate(polynomial)]
    for i in range(size):
        for j in range(size - 1, i - 1, -1):
            moved[j] += at * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def largest_roots(polynomial: list[int], count: int, digits: int = DIGITS) -> list[tuple[Decimal, int]]:
    """The ``count`` largest positive roots (more if the last is repeated) with how often each occurs, falling."""
    total = roots_above(polynomial, 0, 0)
    high = 1
    while roots_above(polynomial, high, 0):
        high *= 2
    found, have = [], 0
    # Intervals (low, high], in units of 2**-halvings, with the roots above each end; the largest is on top.
    waiting = [(0, high, 0, total, 0)]
    bits = math.ceil(digits * math.log2(10))
    while waiting and have < count:
        low, high, halvings, above_low, above_high = waiting.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1 and low:
            found.append((_refined(polynomial, low, high, halvings, bits), 1))
            have += 1
        elif low.bit_length() > bits:
            found.append((_as_decimal(low + high, halvings + 1), above_low - above_high))
            have += above_low - above_high
        else:
            low, high, halvings = 2 * low, 2 * high, halvings + 1
            middle = (low + high) // 2
            above = roots_above(polynomial, middle, halvings)
            waiting += [(low, middle, halvings, above_low, above), (middle, high, halvings, above, above_high)]
    return found


def _as_decimal(value: int, halvings: int) -> Decimal:
    return Decimal(value) / Decimal(1 << halvings)


def _refined(polynomial: list[int], low: int, high: int, halvings: int, bits: int) -> Decimal:
    """The only root, a single one, in (low, high] by the signs of values, until ``bits`` bits are known."""

    def sign(at: int, halvings: int) -> int:
        total, unit = 0, 1
        for c in reversed(polynomial):
            total = total * at + c * unit
            unit <<= halvings
        return (total > 0) - (total < 0)

    side = sign(high, halvings)
    while side and low.bit_length() <= bits:
        low, high, halvings = 2 * low, 2 * high, halvings + 1
        middle = (low + high) // 2
        now = sign(middle, halvings)
        if not now:
            return _as_decimal(middle, halvings)
        low, high = (low, middle) if now == side else (middle, high)
    return _as_decimal(low + high, halvings + 1) if side else _as_decimal(high, halvings)


def null_spaces(matrix: np.ndarray, roots: list[tuple[Decimal, int]], digits: int = DIGITS) -> np.ndarray:
    """Unit vectors of the null spaces of ``matrix - root``, as many for each root as it occurs."""
    rng = np.random.default_rng(1)
    found: list[np.ndarray] = []
    with decimal.localcontext(prec=digits + 10):
        cells = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        tiny = roots[0][0].scaleb(-digits - 5) if roots else Decimal(0)
        for root, times in roots:
            lower, order = _factors(cells, root, tiny)
            own: list[np.ndarray] = []
            for _ in range(times):
                vector = np.array([Decimal(int(v)) for v in rng.integers(-999, 1000, len(matrix))], object)
                for _ in range(3):
                    vector = _solved(lower, order, vector)
                    vector = vector / max(abs(vector))
                    for other in own:
                        vector = vector - other * (vector @ other)
                    vector = vector / (vector @ vector).sqrt()
                own.append(vector)
            found += own
    return np.array(found, np.float64).reshape(-1, len(matrix))


def _factors(cells: np.ndarray, root: Decimal, tiny: Decimal) -> tuple[np.ndarray, np.ndarray]:
    """Triangular factors, in one matrix, and the order of rows, of ``cells - root``."""
    a, size = cells.copy(), len(cells)
    a[np.arange(size), np.arange(size)] -= root
    order = np.arange(size)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        a[k + 1 :, k] = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
    return a, order


def _solved(factors: np.ndarray, order: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = right[order]
    for k in range(len(x)):
        x[k + 1 :] -= factors[k + 1 :, k] * x[k]
    for k in range(len(x) - 1, -1, -1):
        x[k] = x[k] / factors[k, k]
        x[:k] -= factors[:k, k] * x[k]
    return x


def _usual_size(rows: DataFrame, vector_col: str) -> int:
    sizes = rows.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sizes["size"] if sizes else 0


def learn(rows: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all usable vectors; None where there are none."""
    rows = _usable(rows, vector_col)
    size = _usual_size(rows, vector_col)
    if not size:
        return None
    n, sums, matrix = scatter(rows.where(F.size(vector_col) == size), vector_col, size)
    roots = largest_roots(characteristic_polynomial(rows.sparkSession, matrix), components)
    vectors = null_spaces(matrix, roots)[:components]
    values = [float(root / (n * n)) for root, times in roots for _ in range(times)][:components]
    trace = sum(int(matrix[i, i]) for i in range(size)) / (n * n)
    return Whitening(n, sums, vectors, np.array(values), trace)


def whiten(rows: DataFrame, model: Whitening | None, vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: the input ``row`` and the vector's place on the component.

    ``deviation`` is the exact squared distance of the integer vector from
    the mean, times n squared; ``explained`` the component's share of all variance.
    """
    size = len(model.sums) if model else -1
    rows = _usable(rows, vector_col).where(F.size(vector_col) == size)
    kept = rows.select(F.struct("*").alias("row"), F.col(vector_col).alias("vector"))
    places = "n long, deviation decimal(38,0), whitened array<double>"

    @F.arrow_udf(places)
    def placed(vectors: pa.Array) -> pa.Array:
        x = entries(vectors, size)
        whitened = model.apply(x)
        ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
        away = x.astype(object) * model.n - np.array(model.sums, object)
        deviation = pa.array([Decimal(int(v)) for v in (away * away).sum(1)], pa.decimal128(38, 0))
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))
        return pa.StructArray.from_arrays([pa.array(np.full(len(x), model.n)), deviation, lists], ["n", "deviation", "whitened"])

    if not model or not len(model.values):
        return rows.limit(0).select(F.struct("*").alias("row"), *(F.lit(None).cast(t).alias(c) for c, t in map(str.split, _OUT.split(", "))))
    explained = F.array(*(F.lit(float(v / model.trace)) for v in model.values))
    out = kept.select("row", placed("vector").alias("to"))
    out = out.select("row", "to.n", "to.deviation", F.posexplode("to.whitened").alias("at", "whitened"))
    return out.select("row", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", explained[F.col("at")].alias("explained"))


def identity_error(rows: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """The largest entry, by size, of the whitened vectors' covariance minus the identity."""
    size, count = len(model.sums), len(model.values)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            places = model.apply(entries(batch.column(0), size))
            places = np.hstack([np.ones((len(places), 1)), places])
            total += places.T @ places
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "total"])

    used = _usable(rows, vector_col).where(F.size(vector_col) == size).select(vector_col)
    cells = used.mapInArrow(sums, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").toArrow()
    mean = cells.column("total").to_numpy().reshape(count + 1, count + 1) / model.n
    return float(np.abs(mean[1:, 1:] - np.outer(mean[0, 1:], mean[0, 1:]) - np.eye(count)).max(initial=0))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector of ``embeddings`` on its 32 leading components, with the check of the covariance."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    model = learn(rows)
    error = identity_error(rows, model) if model else None
    return whiten(rows, model).select(
        "row.vec_id", "component", "n", F.expr("try_cast(deviation as long)").alias("deviation"), "whitened", "explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
