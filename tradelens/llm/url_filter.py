"""Allow or block pages by their URL: host and path rules first, then a learned score.

URLs that no rule decides are scored by logistic regression on hashed character
n-grams of host and path. A small labelled URL table is enough to train it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Holds for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str


def split_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for null and where ``://`` is missing."""
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def decide_by_rules(rules: list[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def with_grams(urls: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Add ``grams``: the character n-grams of host and path, each marked by the part it is from."""
    def cut(column: str, mark: str, n: int) -> Column:
        whole = F.concat(F.lit("^"), F.col(column), F.lit("$"))
        return F.when(F.length(whole) >= n, F.transform(F.sequence(F.lit(1), F.length(whole) - n + 1),
                                                        lambda i: F.concat(F.lit(mark), F.substring(whole, i, n)))
                      ).otherwise(F.array().cast("array<string>"))

    return urls.withColumn("grams", F.concat(*[cut(c, m, n) for c, m in (("host", "h"), ("path", "p")) for n in sizes]))


def filter_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame, sizes: tuple[int, ...] = (3, 4),
                buckets: int = 1 << 12, threshold: float = 0.5, regularisation: float = 0.01) -> DataFrame:
    """Judge every page's URL.

    ``pages`` needs ``page_id`` and ``url``. ``labelled`` is a small table of ``url`` and
    ``verdict`` (allow or block; other rows are ignored). Returns one row per input row: ``page_id``,
    ``host``, ``path``, ``rule`` (null if none fits), ``verdict``, and ``block_score``, the learned
    probability of a block, which decides from ``threshold`` up where no rule fits.

    Null URLs and those without ``://`` have an empty host and path and are scored as such. If the
    labelled rows know only one verdict, it holds for all; without any, pages are allowed.
    Repeated rows are judged alike. No table, no rows.
    """
    known = (with_grams(split_urls(labelled.filter("verdict IN ('allow', 'block')")), sizes)
             .withColumn("label", (F.col("verdict") == "block").cast("double")))
    name, verdict = decide_by_rules(rules)
    urls = split_urls(pages.select("page_id", "url"))
    seen = {row.label for row in known.select("label").distinct().collect()}
    if len(seen) == 2:
        hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features")
        model = LogisticRegression(regParam=regularisation, maxIter=50).fit(hashing.transform(known).select("features", "label"))
        scored = (model.transform(hashing.transform(with_grams(urls, sizes)))
                  .withColumn("block_score", vector_to_array("probability")[1]))
    else:
        scored = urls.withColumn("block_score", F.lit(max(seen, default=0.0)))
    learned = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", name.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "block_score")


def label_by_rules(pages: DataFrame, rules: list[Rule], rows: int) -> DataFrame:
    """A small labelled table: about ``rows`` distinct URLs, picked by hash, that a rule decides."""
    _, verdict = decide_by_rules(rules)
    decided = split_urls(pages.select("url").distinct()).withColumn("verdict", verdict).filter("verdict IS NOT NULL").select("url", "verdict")
    return decided.orderBy(F.xxhash64("url")).limit(rows)
