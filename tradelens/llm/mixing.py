"""Mix a corpus to target weights when documents belong to domains only in part.

A classifier, trained on a labelled table, gives each document a probability for
every domain. A document's tokens count towards the domains in these shares.
Projected gradient descent then finds a rate for each document (how often it is
used in training), never below zero, so that the expected tokens of each domain
match its target and rates stay as near to 1 as that allows.

Each gradient step is one aggregation over all documents. Only the domain
totals reach the driver: a document's rate follows from its probabilities and the
steps so far, so no rates are stored between steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import attach, stored
from tradelens.llm.text import LOWER, blocks, span_hashes, words


def word_buckets(texts: pa.Array, buckets: int):
    """For each block of texts: first row, number of texts, and row and bucket of each word."""
    for block in blocks(texts):
        data = LOWER[block.data]
        starts, ends, row = words(data, block.offsets)
        yield block.first, len(block.offsets) - 1, row, (span_hashes(data, starts, ends) % np.uint64(buckets)).astype(np.int64)


def learn_domains(known: DataFrame, domains: list[str], buckets: int) -> np.ndarray:
    """Log likelihood of each word bucket in each domain (multinomial naive Bayes)."""
    def count(batches):
        total = np.zeros((len(domains), buckets), np.int64)
        for batch in batches:
            number = np.array([domains.index(d) for d in batch.column(0).to_pylist()], np.int64)
            for first, _, row, bucket in word_buckets(batch.column(1), buckets):
                np.add.at(total, (number[first + row], bucket), 1)
        domain, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(domain), pa.array(bucket), pa.array(total[domain, bucket])],
                                         ["domain", "bucket", "n"])

    total = np.full((len(domains), buckets), 0.5)
    for domain, bucket, n in (known.mapInArrow(count, "domain long, bucket long, n long")
                              .groupBy("domain", "bucket").agg(F.sum("n")).collect()):
        total[domain, bucket] += n
    return np.log(total / total.sum(axis=1, keepdims=True))


def rate_after(steps: list[list[float]], hold: float) -> Column:
    """A document's rate after gradient steps along the domains' deviations, kept at zero or more."""
    rate = F.lit(1.0)
    for step in steps:
        push = sum(F.col("shares")[k] * float(x) for k, x in enumerate(step))
        rate = F.greatest(F.lit(0.0), rate * (1 - hold) + hold - push)
    return rate


def mix_to_targets(docs: DataFrame, known: DataFrame, targets: dict[str, float], sample_rows: int = 2000, buckets: int = 1 << 14,
                   evidence_words: int = 20, hold: float = 0.001, tolerance: float = 0.002, most_steps: int = 40) -> DataFrame:
    """Find each document's rate for the target mix.

    ``known`` has ``text`` and ``domain`` of labelled texts; at most about ``sample_rows`` of each domain in ``targets`` are
    used, picked by hash. ``targets`` gives each domain's wanted share of all tokens (words); they are scaled to sum to 1.
    ``evidence_words`` limits how sure the classifier gets from a long text, and ``hold`` pulls rates towards 1.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``domain`` (the likeliest), ``shares`` (a probability for
    each domain by name), ``rate`` and ``copies``: the rate rounded up or down by a hash of the doc_id, so that
    copies meet the targets on average. Texts without words have no tokens and even shares. A
    domain without any tokens can't be filled; the others then keep their relative weights as near as possible.
    """
    domains = sorted(targets)
    goal = np.array([targets[d] for d in domains], float)
    known = known.select(F.col("domain").cast("string"), "text").filter(F.col("domain").isin(domains) & F.col("text").isNotNull())
    sizes = stored(known.groupBy("domain").agg(F.count("*").alias("size")), "sizes")
    sample = attach(known, sizes, "domain", "inner").filter(
        F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.floor(F.col("size") / sample_rows))) == 0).select("domain", "text")
    model = docs.sparkSession.sparkContext.broadcast(learn_domains(sample, domains, buckets))

    def shares(batches):
        table = model.value
        for batch in batches:
            n, sums = np.zeros(len(batch), np.int64), np.zeros((len(batch), len(domains)))
            for first, size, row, bucket in word_buckets(batch.column(1), buckets):
                n[first:first + size] = np.bincount(row, minlength=size)
                for k in range(len(domains)):
                    sums[first:first + size, k] = np.bincount(row, table[k][bucket], size)
            sums *= (np.minimum(n, evidence_words) / np.maximum(n, 1))[:, None]
            odds = np.exp(sums - sums.max(axis=1, keepdims=True))
            odds /= odds.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array([domains[k] for k in odds.argmax(axis=1)], pa.string()),
                 pa.array(odds.tolist(), pa.list_(pa.float64()))], ["doc_id", "n_tokens", "domain", "shares"])

    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        shares, "doc_id long, n_tokens long, domain string, shares array<double>"), "shares")
    steps: list[list[float]] = []
    size = None
    while len(steps) < most_steps:
        rate = rate_after(steps, hold)
        totals = np.array([x or 0.0 for x in rows.agg(
            *[F.sum(F.col("n_tokens") * F.col("shares")[k] * rate) for k in range(len(domains))]).first()], float)
        if size is None:
            size = totals
            wanted = goal * (size > 0) / max((goal * (size > 0)).sum(), 1e-300) * size.sum()
        off = totals - wanted
        if np.abs(off).max() <= tolerance * size.sum():
            break
        steps.append((off / np.maximum(size, 1e-300) * (size > 0)).tolist())
    rate = rate_after(steps, hold)
    part = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return rows.select("doc_id", "n_tokens", "domain", "shares", rate.alias("rate"), F.floor(rate + part).cast("int").alias("copies"))
