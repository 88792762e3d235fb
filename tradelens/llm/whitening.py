"""Whitening of vectors by exact eigenvalues of their scatter matrix.

Components are scaled to whole numbers, so the scatter matrix of any number of rows
is exact, and so is its characteristic polynomial: tasks compute it modulo one prime
each, from the matrix's Hessenberg form, and the Chinese remainder theorem joins the results. All roots
of this polynomial are real, so Descartes' rule counts exactly how many exceed a
value, which isolates the largest ones to any precision. Inverse iteration at
these roots gives the null spaces, that is, the principal components.

The driver holds one square matrix of the vectors' length, never rows.
"""

from __future__ import annotations

from decimal import Context, Decimal, localcontext
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType

from tradelens.llm.tables import stored
from tradelens.llm.vectors import integer_vectors, matrix

# Bits to which the largest eigenvalue is known, and digits of the elimination.
ROOT_BITS = 128
DIGITS = 80


class Scatter(NamedTuple):
    n: int  # vectors
    sums: list[int]  # per dimension
    matrix: np.ndarray  # n squared times the covariance, as Python integers


class Components(NamedTuple):
    vectors: np.ndarray  # unit eigenvectors, one row each
    variances: np.ndarray  # eigenvalues of the covariance
    shares: list[float | None]  # of the total variance


def scatter(fit: DataFrame) -> Scatter | None:
    """Exact scatter of the vectors ``x``; None without rows. Each task adds up its own products."""
    def products(batches):
        total = 0
        for batch in batches:
            x = matrix(batch.column(0))
            x = np.column_stack([np.ones(len(x), np.int64), x])
            exact = int(abs(x).max(initial=0)) ** 2 * len(x) < 1 << 53
            total = total + ((x.astype(float).T @ x.astype(float)).astype(np.int64) if exact else x.astype(object).T @ x).astype(object)
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                              pa.array(list(map(Decimal, total[i, j])), pa.decimal128(38, 0))], ["i", "j", "value"])

    found = fit.select("x").mapInArrow(products, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    if not found:
        return None
    size = max(r.i for r in found) + 1
    total = np.zeros((size, size), object)
    for i, j, value in found:
        total[i, j] = total[j, i] = int(value)
    n, sums = total[0, 0], total[0, 1:]
    return Scatter(n, list(sums), n * total[1:, 1:] - np.outer(sums, sums))


def is_prime(n: int) -> bool:
    """Miller-Rabin; with these bases it is certain below 3 215 031 751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x in (1, n - 1):
            continue
        if not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_above(least_product: int) -> list[int]:
    """Primes below 2**31, largest first, whose product exceeds ``least_product``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= least_product:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def hessenberg(h: np.ndarray, p: int) -> np.ndarray:
    """A similar matrix modulo ``p`` with zeros below the first subdiagonal."""
    for k in range(len(h) - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    return h


def polynomial_modulo(a: np.ndarray, p: int) -> list[int]:
    """The characteristic polynomial of ``a`` modulo ``p``, constant term first."""
    h = hessenberg((a % p).astype(np.int64), p)
    size = len(h)
    # Row m is the polynomial of the leading m by m block.
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for m in range(1, size + 1):
        weights, chain = np.zeros(m, np.int64), 1
        for i in range(m - 1, -1, -1):
            weights[i] = chain * int(h[i, m - 1]) % p
            chain = chain * int(h[i, i - 1]) % p
        found[m, 1:] = found[m - 1, :-1]
        found[m] = (found[m] - (weights[:, None] * found[:m] % p).sum(axis=0)) % p
    return found[size].tolist()


def characteristic_polynomial(spark: SparkSession, a: np.ndarray) -> list[int]:
    """Exact coefficients for a symmetric whole-number matrix without negative eigenvalues, constant term first."""
    size = len(a)
    # No coefficient exceeds (1 + mean eigenvalue) ** size, by Maclaurin's inequality.
    primes = primes_above(2 * (2 + int(np.trace(a)) // size) ** size)

    def remainders(batches):
        for batch in batches:
            found = [polynomial_modulo(a, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["p", "found"])

    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    whole = reduce(int.__mul__, primes, 1)
    total = [0] * (size + 1)
    for p, found in rows.mapInArrow(remainders, "p long, found array<long>").collect():
        factor = whole // p * pow(whole // p, -1, p)
        total = [(t + factor * c) % whole for t, c in zip(total, found)]
    return [t - whole if 2 * t > whole else t for t in total]


def roots_above(polynomial: list[int], value: int) -> int:
    """How many roots exceed ``value``: the sign changes after shifting it to 0, if all roots are real."""
    shifted = list(polynomial)
    for start in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, start - 1, -1):
            shifted[k] += value * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int, top: int) -> tuple[list[int], int]:
    """The ``most`` largest of only real, non-negative roots, none above ``top``; and the bits after the point they are given with.

    Halving finds each root. Once it is alone between the bounds, the polynomial's sign tells on which side it lies.
    """
    size = len(polynomial) - 1
    bits = max(0, ROOT_BITS - top.bit_length())
    scaled = [c << bits * (size - k) for k, c in enumerate(polynomial)]
    positive, roots = roots_above(scaled, 0), []
    for rank in range(1, min(most, size) + 1):
        low, high, above_low, above_high = 0, top << bits, positive, 0
        while positive >= rank and high - low > 1:
            middle = (low + high) // 2
            if above_low == rank and above_high == rank - 1:
                value = reduce(lambda total, c: total * middle + c, reversed(scaled))
                above = rank if value * (-1) ** rank > 0 else rank - 1
            else:
                above = roots_above(scaled, middle)
            if above >= rank:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high if positive >= rank else 0)
    return roots, bits


def solved(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve a system of decimals by elimination; where a pivot vanishes, a tiny one takes its place."""
    a = np.column_stack([a, b])
    size, tiny = len(a), abs(a).max() * Decimal(10) ** -DIGITS
    for k in range(size):
        pivot = k + int(np.argmax(abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1:, k:] -= np.outer(a[k + 1:, k] / a[k, k], a[k, k:])
    x = a[:, size]
    for k in range(size - 1, -1, -1):
        x[k] = (x[k] - a[k, k + 1:size] @ x[k + 1:]) / a[k, k]
    return x


def null_vectors(a: np.ndarray, roots: list[int], bits: int) -> np.ndarray:
    """Unit eigenvectors of ``a`` for its largest eigenvalues, at right angles also where these coincide."""
    found = []
    with localcontext(Context(prec=DIGITS)):
        exact = np.vectorize(Decimal, otypes=[object])(a)
        for root in roots:
            shifted = exact - np.diag([Decimal(root) / 2 ** bits] * len(a))
            start = np.random.default_rng(len(found)).integers(1, 1000, len(a))
            vector = np.array([Decimal(int(v)) for v in start], object)
            for _ in range(3):
                vector = solved(shifted, vector)
                for _ in range(2):
                    vector = vector / (vector @ vector).sqrt()
                    for other in found:
                        vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found).astype(float)


def principal_components(spark: SparkSession, fit: Scatter, most: int) -> Components:
    """The ``most`` components of largest variance (fewer for shorter vectors), in falling order."""
    trace = int(np.trace(fit.matrix))
    roots, bits = largest_roots(characteristic_polynomial(spark, fit.matrix), most, trace) if trace else ([0] * min(most, len(fit.sums)), 0)
    whole = fit.n ** 2 << bits
    return Components(null_vectors(fit.matrix, roots, bits), np.array([root / whole for root in roots]),
                      [root / (trace << bits) if trace else None for root in roots])


def project(rows: DataFrame, fit: Scatter, found: Components) -> DataFrame:
    """Add ``scores``, each vector's coordinates along the components, of unit variance (null where a component has
    none), and ``deviation``, n squared times its squared distance from the mean, exact."""
    kept = [c for c in rows.columns if c not in ("scores", "deviation")]
    mean = np.array([s / fit.n for s in fit.sums])
    flat = found.variances == 0
    axes = found.vectors.T / np.sqrt(np.where(flat, 1, found.variances))
    square = sum(s * s for s in fit.sums)

    def scored(batches):
        for batch in batches:
            x = matrix(batch.column("x"))
            scores = (x - mean) @ axes if len(x) else np.zeros((0, len(flat)))
            own, cross = (x * x).sum(axis=1).tolist(), (x.astype(object) @ fit.sums if len(x) else [])
            deviation = [Decimal(fit.n * (fit.n * a - 2 * b) + square) for a, b in zip(own, cross)]
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(flat))
            values = pa.array(scores.ravel(), mask=np.tile(flat, len(x)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, values),
                                              pa.array(deviation, pa.decimal128(38, 0))], [*kept, "scores", "deviation"])

    schema = rows.select(kept).schema.add("scores", ArrayType(DoubleType())).add("deviation", DecimalType(38, 0))
    return rows.select(kept).mapInArrow(scored, schema)


def identity_error(fit_rows: DataFrame, fit: Scatter, found: Components) -> float | None:
    """The largest difference between the covariance of the scores and the identity; None if nothing varies."""
    live = [k for k, variance in enumerate(found.variances) if variance > 0]
    if not live:
        return None
    pairs = [(i, j) for i in live for j in live if i <= j]
    scores = F.col("scores")
    row = project(fit_rows, fit, found).agg(*[F.covar_pop(scores[i], scores[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs))


def whiten_vectors(table: DataFrame, most: int = 4, scale: int = 256) -> DataFrame:
    """Coordinates of all vectors along the components of largest variance, each scaled to unit variance.

    ``table`` needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors
    count as floor(``scale`` * component), and each distinct one once in means and variances. Returns a row per vector and
    ``component`` (1 varies most): ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation`` (n squared times
    the squared distance from the mean, exact), ``whitened``, ``explained`` (share of the variance) and ``identity_error``.

    Null and empty vectors, and those with a null or non-finite component, are left out. Repeated
    rows each get their results. A component without variance has null ``whitened``. No vector, no rows.
    Vectors of several lengths fail the job.
    """
    rows = stored(integer_vectors(table, scale).select("vec_id", "x"), "integer-vectors")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    fit = scatter(distinct)
    if fit is None:
        return rows.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                                                 "explained double, identity_error double")
    found = principal_components(rows.sparkSession, fit, most)
    error = identity_error(distinct, fit, found)
    shares = F.array(*[F.lit(share).cast("double") for share in found.shares])
    return project(rows, fit, found).select("vec_id", "deviation", F.posexplode("scores").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("_at")].alias("explained"), F.lit(error).cast("double").alias("identity_error"))
