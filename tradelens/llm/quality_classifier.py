"""Quality scores by regularised quadratic discriminant analysis.

Each class of labelled documents is a normal distribution over transformed
text statistics. Its covariance shrinks towards the pooled one and towards a
round one, which keeps it well conditioned when a class has few rows. The
difference of the two log densities is calibrated on the labelled rows, as real
documents have heavier tails than a normal distribution.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.statistics import COUNTS, measure
from tradelens.llm.tables import stored


def features(counts: np.ndarray) -> np.ndarray:
    """Statistics on scales where most documents are near to normally distributed."""
    n, chars, symbols, dup_lines, repeat, distinct, marks, n_lines = np.maximum(counts, 0).astype(float).T
    some = np.maximum(n, 1)
    return np.column_stack([
        np.log1p(n), np.log1p(chars / some), np.log1p(20 * symbols / some), np.log1p(dup_lines),
        np.log1p(20 * repeat / some), np.log((distinct + 1) / (n + 1)), np.sqrt(marks / some), np.log1p(20 * n_lines / some)])


class Discriminant(NamedTuple):
    prior: np.ndarray
    means: np.ndarray
    factors: np.ndarray  # inverse Cholesky factor of each class covariance

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, on a scale that tames far outliers."""
        density = []
        for prior, mean, factor in zip(self.prior, self.means, self.factors):
            z = (x - mean) @ factor.T
            density.append(np.log(prior) + np.log(np.diag(factor)).sum() - 0.5 * (z * z).sum(axis=1))
        return np.arcsinh(density[1] - density[0])


def fit(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, to_pooled: float, to_round: float) -> Discriminant:
    """Fit both classes from their row counts, sums and sums of products."""
    counts = np.maximum(counts, 1e-9)
    means = sums / counts[:, None]
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(axis=0) / max(counts.sum(), 1)
    factors = []
    for n, own in zip(counts, scatter):
        cov = (1 - to_pooled) * own / max(n, 1) + to_pooled * pooled
        cov = (1 - to_round) * cov + to_round * (np.trace(cov) / len(cov) + 1e-3) * np.eye(len(cov))
        factors.append(np.linalg.inv(np.linalg.cholesky(cov)))
    return Discriminant((counts + 1) / (counts.sum() + 2), means, np.array(factors))


def learn(measured: DataFrame, labels: DataFrame, to_pooled: float, to_round: float) -> Discriminant:
    """Fit on all rows of ``labels`` (``doc_id``, ``label``); only sums reach the driver."""
    def moments(batches):
        total = {0: 0, 1: 0}
        for batch in batches:
            label = np.array(batch.column(0))
            x = features(np.column_stack([np.array(c) for c in batch.columns[1:]]))
            x = np.column_stack([np.ones(len(x)), x])
            for k in total:
                total[k] = total[k] + x[label == k].T @ x[label == k]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, v in total.items() for _ in np.ravel(v)], pa.int32()),
             pa.array([i for v in total.values() for i in range(np.size(v))], pa.int32()),
             pa.array([float(x) for v in total.values() for x in np.ravel(v)], pa.float64())], ["label", "cell", "value"])

    rows = measured.join(labels, "doc_id").select("label", *COUNTS)
    width = features(np.zeros((1, len(COUNTS)))).shape[1] + 1
    found = np.zeros((2, width * width))
    for label, cell, value in (rows.mapInArrow(moments, "label int, cell int, value double")
                               .groupBy("label", "cell").agg(F.sum("value")).collect()):
        found[label, cell] = value
    found = found.reshape(2, width, width)
    return fit(found[:, 0, 0], found[:, 0, 1:], found[:, 1:, 1:], to_pooled, to_round)


def calibrate(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Intercept and slope that turn margins into class probabilities."""
    x, beta = np.column_stack([np.ones(len(margins)), margins]), np.array([0.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -50, 50)))
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge * np.eye(2)
        beta = beta + np.linalg.solve(curve, x.T @ (weights * (labels - p)) - ridge * (beta - [0.0, 1.0]))
    return beta


def classify_quality(docs: DataFrame, labels: DataFrame, to_pooled: float = 0.1, to_round: float = 0.02,
                     threshold: float = 0.3) -> DataFrame:
    """Score every document's text for quality.

    ``labels`` has one row per labelled document: ``doc_id`` and ``label`` (1:
    good, 0: poor); other values and null are ignored. Returns ``doc_id``,
    ``score`` (0 to 1, higher: good is likelier) and ``predicted`` (1 from
    ``threshold`` up), one row per input row.

    Null and blank texts are scored as texts without words. Repeated rows get
    equal scores. Without labels of both classes the score says little but
    stays defined. No table, no rows.
    """
    measured = stored(measure(docs.withColumn("doc_id", F.col("doc_id").cast("long")), ["doc_id"]), "statistics")
    known = labels.filter("label IN (0, 1)").select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    model = learn(measured, known, to_pooled, to_round)

    def margin(batches):
        for batch in batches:
            found = model.margin(features(np.column_stack([np.array(c) for c in batch.columns[1:]])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "margin"])

    margins = measured.select("doc_id", *COUNTS).mapInArrow(margin, "doc_id long, margin double")
    seen = np.array(margins.join(known, "doc_id").groupBy("label", F.round("margin", 1)).count().collect(), float).reshape(-1, 3)
    intercept, slope = map(float, calibrate(seen[:, 1], seen[:, 0], seen[:, 2]))
    score = 1 / (1 + F.exp(-(F.col("margin") * slope + intercept)))
    return margins.select("doc_id", score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
