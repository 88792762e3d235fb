"""Exact duplicates, vector codes and whitening on small made-up tables with odd rows, against brute force."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from tradelens.llm.exact_duplicates import exact_duplicate_groups
from tradelens.llm.vector_codes import Nearest, encode_vectors, learn_codebooks
from tradelens.llm.vectors import integer_vectors
from tradelens.llm.whitening import characteristic_polynomial, largest_roots, roots_above, whiten_vectors

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("table_bytes", [1, 300, 64 << 20])
def test_exact_duplicates_equal_brute_force(spark, table_bytes):
    rng = random.Random(1)
    pool = ["", " ", "a", "A", "a ", "é", "é", "x" * 5000, *(f"text {i}" for i in range(40))]
    texts = [None, "", "x" * 5000, *rng.choices(pool, k=150), *["text 1"] * 150]
    rows = [(i, text, "s", 1, True) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, entry string, n int, kept boolean").repartition(5)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    want = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_duplicate_groups(docs, table_bytes).collect())) == want


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (-5, "c"), (None, "c")], "doc_id long, text string")
    found = exact_duplicate_groups(docs).collect()
    assert sorted((r.text_sha256[:4], r.keep_id or 0, r.group_size) for r in found if r.kept) == sorted(
        (hashlib.sha256(t.encode()).hexdigest()[:4], i, n) for t, i, n in (("a", 1, 3), ("b", 0, 2), ("c", -5, 2)))
    assert len(found) == 7 and exact_duplicate_groups(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors of eight components around three centres, with repeated and unusable ones."""
    rng = np.random.default_rng(2)
    good = [(int(i), rng.normal(i % 3, 0.4, 8).round(3).tolist(), int(i % 2)) for i in rng.permutation(300)]
    good += [(1000 + i, good[0][1], None) for i in range(100)]
    bad = [(2000, None, 1), (2001, [], 1), (2002, [NAN] + [0.0] * 7, 1), (2003, [None] + [0.0] * 7, 1), (2004, [-INF] + [0.0] * 7, None)]
    table = spark.createDataFrame([(i, v, label, "x", 7) for i, v, label in good + bad],
                                  "vec_id long, embedding array<double>, label int, code string, scores int").repartition(4)
    return table, good


def test_vector_codes_equal_brute_force(vectors):
    table, good = vectors
    good = sorted(good)
    x = np.floor(1024 * np.array([v for _, v, _ in good])).astype(int).reshape(-1, 2, 4)
    want = [x[:20, part].copy() for part in range(2)]
    codes, error = np.zeros((len(x), 2), int), np.zeros((len(x), 2), int)
    for step in range(4):
        for part in range(2):
            distance = ((x[:, part, None] - want[part]) ** 2).sum(axis=2)
            codes[:, part], error[:, part] = distance.argmin(axis=1), distance.min(axis=1)
            for entry in set(codes[:, part]) if step < 3 else ():
                mine = x[codes[:, part] == entry, part]
                want[part][entry] = mine.sum(axis=0) // len(mine)
    usable = integer_vectors(table, 1024)
    for cell in (1, 100, 10_000):  # narrow cells, sensible ones, and one cell for everything
        found = learn_codebooks(usable, parts=2, size=20, rounds=3, cell=cell)
        assert found.tolist() == [entries.tolist() for entries in want]
    rows = sorted((r.vec_id, list(r.code), r.error) for r in encode_vectors(usable, found).collect())
    assert rows == [(i, code.tolist(), e.sum()) for (i, _, _), code, e in zip(good, codes, error)]
    assert learn_codebooks(usable.limit(0)) is None


def test_equal_entries_go_to_the_first():
    entry, distance = Nearest(np.array([[5, 5], [0, 0], [0, 0], [10, 0]]), 4).find(np.array([[0, 0], [5, 0], [5, 1], [-900, 3]]))
    assert entry.tolist() == [1, 0, 0, 1] and distance.tolist() == [0, 25, 16, 810009]


def test_whitening_equals_plain_eigenvectors(vectors):
    table, good = vectors
    x = np.floor(256 * np.array([v for _, v, _ in sorted(good)]))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    rows = sorted(whiten_vectors(table).collect(), key=lambda r: (r.vec_id, r.component))
    found = np.array([r.whitened for r in rows]).reshape(-1, 4)
    assert [(r.vec_id, r.component) for r in rows] == [(i, k) for i, _, _ in sorted(good) for k in (1, 2, 3, 4)]
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose([r.explained for r in rows[:4]], values[::-1][:4] / values.sum()) and rows[0].identity_error < 1e-12
    n, sums = len(fit), fit.sum(axis=0)
    assert [int(r.deviation) for r in rows[::4]] == ((n * x - sums) ** 2).sum(axis=1).astype(int).tolist() and rows[0].n == n


def test_whitening_of_flat_and_symmetric_tables(spark):
    schema = "vec_id long, embedding array<double>"
    one = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r.component, r.n, r.whitened, r.explained, r.identity_error) for r in one] == [(1, 1, None, None, None), (2, 1, None, None, None)] * 2
    assert whiten_vectors(spark.createDataFrame([], schema)).count() == 0
    # Three equal eigenvalues: any directions at right angles do.
    corners = [(k, [float(s) if k // 2 == d else 0.0 for d in range(3)]) for k, s in enumerate([1, -1] * 3)]
    found = whiten_vectors(spark.createDataFrame(corners, schema)).collect()
    assert len(found) == 18 and found[0].identity_error < 1e-12 and all(abs(r.explained - 1 / 3) < 1e-12 for r in found)


def test_polynomial_and_roots_are_exact(spark):
    rng = np.random.default_rng(3)
    half = rng.integers(-10**6, 10**6, (5, 7)).astype(object)
    a = half.T @ half  # rank 5 of 7
    found = characteristic_polynomial(spark, a)
    for value in range(8):  # a polynomial of degree 7 is fixed by eight values
        rows = [[Fraction((value if i == j else 0) - a[i, j]) for j in range(7)] for i in range(7)]
        determinant = Fraction(1)
        for k in range(7):
            pivot = next((i for i in range(k, 7) if rows[i][k]), None)
            if pivot is None:
                determinant = Fraction(0)
                break
            if pivot != k:
                rows[k], rows[pivot], determinant = rows[pivot], rows[k], -determinant
            determinant *= rows[k][k]
            for i in range(k + 1, 7):
                factor = rows[i][k] / rows[k][k]
                rows[i] = [x - factor * y for x, y in zip(rows[i], rows[k])]
        assert sum(c * value**k for k, c in enumerate(found)) == determinant
    assert roots_above(found, 0) == 5
    roots, bits = largest_roots(found, 7, int(np.trace(a)))
    want = np.linalg.eigvalsh(a.astype(float))[::-1]
    assert np.allclose([r / 2**bits for r in roots[:5]], want[:5], rtol=1e-9) and roots[5:] == [0, 0]
