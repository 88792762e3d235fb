"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the documents so far and the folder of the input
tables, and returns the documents it keeps. ``run`` stores every stage's result
on shared storage, so a lost executor costs one stage's work at most.

Verdicts are matched to documents by doc_id, and by the text too where a doc_id
is missing or stands for several texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.decontamination import find_leaks
from tradelens.llm.jobs import LANGUAGE_TARGETS, SHARDS
from tradelens.llm.mixing import mix_to_targets
from tradelens.llm.near_duplicates import near_duplicate_groups
from tradelens.llm.quality_rules import apply_quality_rules
from tradelens.llm.sharding import assign_shards
from tradelens.llm.tables import attach, stored
from tradelens.sources.tables import read_table


def told_apart(docs: DataFrame) -> DataFrame:
    """Give texts without a doc_id of their own one made from a hash, above all usual ids; ``_given`` has the old one."""
    text = F.xxhash64("text")
    several = stored(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high"))
                     .filter("low != high").select("doc_id", F.lit(True).alias("_several")), "shared-ids")
    made = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
    return attach(docs, several, "doc_id").select(
        *[F.when(F.col("doc_id").isNull() | F.col("_several"), made).otherwise(F.col("doc_id")).alias("doc_id")
          if name == "doc_id" else name for name in docs.columns], F.col("doc_id").alias("_given"))


def as_given(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col("_given")).drop("_given")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return attach(docs, stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_good_form(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    docs = told_apart(docs)
    return as_given(without(docs, apply_quality_rules(docs).filter("NOT kept")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat it."""
    docs = told_apart(docs)
    groups = stored(near_duplicate_groups(docs), "near-duplicates")
    once = without(docs, groups.filter("NOT kept"))
    repeated = stored(groups.filter("kept").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    copies = attach(once, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return as_given(without(once, repeated).unionByName(copies.select(once.columns)))


def keep_unseen_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold benchmark items."""
    docs = told_apart(docs)
    return as_given(without(docs, find_leaks(docs, read_table(spark, folder, "benchmark"))))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each language gets its share of the tokens."""
    docs = told_apart(docs)
    rates = mix_to_targets(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_TARGETS)
    copies = stored(rates.filter("copies != 1").groupBy("doc_id").agg(F.max("copies").alias("_copies")), "copies")
    mixed = attach(docs, copies, "doc_id").withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)))))
    return as_given(mixed.select(docs.columns))


def spread_over_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard and its place there."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_form),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", keep_unseen_text),
    ("language mixing", mix_languages),
    ("sharding", spread_over_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the sharded corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
