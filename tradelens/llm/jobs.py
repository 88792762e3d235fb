"""The corpus operators applied to the tables of one folder, with production settings.

Each job takes the session and the folder and covers the whole table. Labels
teach a model only from documents outside the held-out fold.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.decontamination import find_leaks
from tradelens.llm.exact_duplicates import exact_duplicate_groups
from tradelens.llm.languages import identify_languages
from tradelens.llm.mixing import mix_to_targets
from tradelens.llm.near_duplicates import near_duplicate_groups
from tradelens.llm.quality_classifier import classify_quality
from tradelens.llm.quality_rules import apply_quality_rules
from tradelens.llm.records import tokenize_to_records
from tradelens.llm.sharding import assign_shards
from tradelens.llm.tables import attach, is_held_out, stored
from tradelens.llm.toxicity import score_toxicity
from tradelens.llm.url_filter import Rule, filter_urls, label_by_rules
from tradelens.llm.vector_codes import encode_vectors, learn_codebooks
from tradelens.llm.vectors import integer_vectors
from tradelens.llm.whitening import whiten_vectors
from tradelens.sources.tables import read_table

SHARDS = 40
LANGUAGE_TARGETS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def learning_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~is_held_out("doc_id", 5, 0))
    return labels.select("doc_id", F.col(column).alias("label"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with its fold."""
    scored = classify_quality(read_table(spark, folder, "documents"), learning_labels(spark, folder, "quality"), threshold=0.3)
    return scored.select("doc_id", is_held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document; row counts of shards differ by one at most."""
    raw = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    docs = read_table(spark, folder, "documents").select(
        F.col("doc_id").cast("long"), (F.octet_length(raw) + 16).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    return assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    return apply_quality_rules(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page; URLs that the rules decide teach the model for the rest."""
    pages = read_table(spark, folder, "pages")
    return filter_urls(pages, URL_RULES, label_by_rules(pages, URL_RULES, rows=2000))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with its fold."""
    scored = score_toxicity(read_table(spark, folder, "documents"), learning_labels(spark, folder, "toxic"), threshold=0.5)
    return scored.select("doc_id", is_held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted", "n_terms", "n_quoted")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document for the target mix of languages."""
    docs = read_table(spark, folder, "documents")
    return mix_to_targets(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_TARGETS)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with its fold."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, docs.filter(~is_held_out("doc_id", 4, 2)))
    return found.select("doc_id", is_held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, from the record files."""
    return tokenize_to_records(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of identical texts of every document."""
    return exact_duplicate_groups(read_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding, its error, the error of its label and a checksum of the codebooks."""
    vectors = stored(integer_vectors(read_table(spark, folder, "embeddings"), 1024).select("vec_id", "label", "x"), "integer-vectors")
    codebooks = learn_codebooks(vectors, parts=4, size=256, rounds=4)
    if codebooks is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(encode_vectors(vectors, codebooks), "codes")
    totals = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return attach(coded, totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates along the four components of largest variance."""
    found = whiten_vectors(read_table(spark, folder, "embeddings"), most=4, scale=256)
    return found.withColumn("deviation", F.col("deviation").cast("long"))
