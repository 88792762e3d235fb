"""Quality rules: two plain limits, then robust outlier detection per language and source.

Transformed text statistics of each stratum (one language of one source) get a
minimum-covariance-determinant estimate: the mean and covariance of the half or
more of the rows that lie closest together. Documents far from it by
Mahalanobis distance are rejected. A few bad documents cannot hide by widening
the estimate, as they would with a plain mean and covariance.

Each concentration step is one aggregation over all rows: their moments are
summed by stratum and band of distance, and the closest bands make the next
estimate. No stratum's rows meet in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.statistics import measure
from tradelens.llm.tables import attach, stored

FEATURES = ["length", "word_length", "symbol_rate", "repeat_rate"]
# Spread that a statistic has at least: most documents have no symbols and no repeats.
LEAST_SPREAD = [0.4, 0.12, 0.3, 0.4]
PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def transformed(rows: DataFrame) -> DataFrame:
    some = F.greatest("n_words", F.lit(1))
    return rows.withColumns({
        "length": F.log1p("n_words"), "word_length": F.log1p(F.col("word_chars") / some),
        "symbol_rate": F.log1p(20 * F.col("n_symbols") / some),
        "repeat_rate": F.log1p(20 * F.col("n_repeat_words") / some)})


def distance():
    """Squared Mahalanobis distance, from columns ``center`` and ``factor`` (inverse Cholesky, by rows)."""
    off = [F.col(name) - F.col("center")[i] for i, name in enumerate(FEATURES)]
    cells = {pair: F.col("factor")[k] for k, pair in enumerate(PAIRS)}
    return sum(F.pow(sum(cells[i, j] * off[j] for j in range(i + 1)), F.lit(2)) for i in range(len(off)))


def core_scale(share: float) -> float:
    """What widens the covariance of the closest ``share`` of normal rows to that of all."""
    p, x = len(FEATURES), np.linspace(1e-6, 100, 200_001)
    density = x ** (p / 2 - 1) * np.exp(-x / 2)
    inside = np.cumsum(density) / density.sum() <= share
    return share * p / ((x * density)[inside].sum() / density.sum())


def assign_strata(rows: DataFrame, least: int) -> DataFrame:
    """Per language and source a ``stratum``; small ones share that of their language, then one for all."""
    counts = stored(rows.groupBy("lang", "source").count(), "strata")
    together = F.sum(F.when(F.col("count") < least, F.col("count"))).over(Window.partitionBy("lang"))
    return counts.select(
        F.col("lang").alias("stratum_lang"), F.col("source").alias("stratum_source"),
        F.when(F.col("count") >= least, F.to_json(F.struct("lang", "source")))
        .when(together >= least, F.to_json(F.struct("lang"))).otherwise("{}").alias("stratum"))


def robust_estimates(rows: DataFrame, core: float, steps: int) -> DataFrame:
    """``stratum``, ``center`` and ``factor`` of the closest ``core`` of each stratum's rows."""
    middle = rows.groupBy("stratum").agg(*[
        F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in FEATURES])
    spread = [F.greatest((F.col(name)[2] - F.col(name)[0]) / 1.35, F.lit(least))
              for name, least in zip(FEATURES, LEAST_SPREAD)]
    found = middle.select("stratum", F.array(*[F.col(name)[1] for name in FEATURES]).alias("center"),
                          F.array(*[1 / spread[i] if i == j else F.lit(0.0) for i, j in PAIRS]).alias("factor"))
    scale = core_scale(core)

    def refit(pdf):
        pdf = pdf.sort_values("band")
        n = pdf["n"].to_numpy(float)
        before = np.cumsum(n) - n
        weight = np.clip((core * n.sum() - before) / n, 0, 1)
        total = (n * weight).sum()
        center = np.array([(pdf[f"s{i}"] * weight).sum() for i in range(len(FEATURES))]) / total
        cov = np.zeros((len(FEATURES), len(FEATURES)))
        for i, j in PAIRS:
            cov[i, j] = cov[j, i] = ((pdf[f"p{i}_{j}"] * weight).sum() / total - center[i] * center[j]) * scale
        factor = np.linalg.inv(np.linalg.cholesky(cov + np.diag(np.square(LEAST_SPREAD))))
        return type(pdf)({"stratum": pdf["stratum"].iloc[:1].tolist(), "center": [center.tolist()],
                          "factor": [[factor[i, j] for i, j in PAIRS]]})

    for _ in range(steps):
        banded = attach(rows, stored(found, "estimates"), "stratum").withColumn("band", F.floor(8 * F.log1p(distance())))
        sums = banded.groupBy("stratum", "band").agg(
            F.count("*").alias("n"), *[F.sum(name).alias(f"s{i}") for i, name in enumerate(FEATURES)],
            *[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p{i}_{j}") for i, j in PAIRS])
        found = sums.groupBy("stratum").applyInPandas(
            refit, "stratum string, center array<double>, factor array<double>")
    return stored(found, "estimates")


def apply_quality_rules(docs: DataFrame, core: float = 0.75, steps: int = 4, most: float = 40.0,
                        least_rows: int = 500) -> DataFrame:
    """Judge the form of every document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``. Returns one
    row per input row: ``doc_id``, the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (under
    10 words, or over a fifth of them in repeated runs of five), ``distance``
    (squared, from the robust estimate of the document's stratum; null where the
    base rules failed) and ``kept``.

    ``core`` is the share of a stratum that its estimate rests on, ``most`` the
    greatest distance kept, ``least_rows`` the size from which a language's
    source has its own estimate. Null and blank texts fail the base rules. Null
    languages and sources are strata of their own. Repeated rows are judged
    alike. No table, no rows.
    """
    measured = stored(transformed(measure(docs.withColumn("doc_id", F.col("doc_id").cast("long")), ["doc_id", "lang", "source"]))
                      .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")), "statistics")
    strata = stored(assign_strata(measured, least_rows), "strata")
    rows = attach(measured, strata, F.col("lang").eqNullSafe(F.col("stratum_lang"))
                  & F.col("source").eqNullSafe(F.col("stratum_source")))
    usable = rows.filter(~F.col("base_failed"))
    judged = attach(rows, robust_estimates(usable.select("stratum", *FEATURES), core, steps), "stratum")
    far = F.when(~F.col("base_failed"), distance())
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         far.alias("distance"), (~F.col("base_failed") & F.coalesce(far <= most, F.lit(True))).alias("kept"))
