"""Toxicity scores from a lexicon that tolerates misspelling and knows quotation.

The lexicon is a trie of words and word stems that set toxic training texts
apart. A Levenshtein automaton walks it, so a word with one wrong, missing or
extra letter still finds its term. Hits count less inside quotation marks, as a
report of abuse is not abuse. A text's strength is the largest total of hits
within any window of words, and labelled texts turn strengths into probabilities.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.quality_classifier import calibrate
from tradelens.llm.tables import stored
from tradelens.llm.text import blocks, span_hashes, words

LETTERS = np.isin(np.arange(256), list(range(97, 123)) + list(range(128, 256)))
CLOSING = {start.encode(): end.encode() for start, end in ('""', "“”", "«»", "„“", "‘’")}
MARKS = re.compile(b"|".join([b"\n", *{*CLOSING, *CLOSING.values()}]))
NONE, EXACT, CLOSE = 0, 1, 2
WEIGHTS = np.array([0.0, 1.0, 0.3])
QUOTED = 0.2  # what is left of a hit's weight inside quotation marks


class Lexicon:
    """A trie of terms, searched with up to one edit.

    A state of the search is the set of trie nodes that the letters so far can
    lead to, with the edits spent. States are numbered when first reached.
    """

    def __init__(self, terms: list[str], stems: list[str], fuzzy_letters: int, usual: frozenset[bytes] = frozenset()):
        """``usual`` words are right as they are, and never misspelled terms."""
        self.usual = usual
        self.children: list[dict[int, int]] = [{}]
        self.ends: list[int] = [0]  # length of the term that ends here
        self.stem: list[bool] = [False]
        self.fuzzy = fuzzy_letters
        for term, is_stem in [(t, False) for t in terms] + [(t, True) for t in stems]:
            node = 0
            for byte in term.encode():
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.ends.append(0)
                    self.stem.append(False)
                node = self.children[node][byte]
            self.ends[node] = len(term)
            self.stem[node] |= is_stem
        self.numbers = {frozenset([(0, 0)]): 0}
        self.states = [frozenset([(0, 0)])]
        self.steps: list[dict[int, int]] = [{}]

    def step(self, state: int, byte: int) -> int:
        """The next state; -1 for a dead end and -2 where a stem has ended."""
        found = set()
        for node, edits in self.states[state]:
            to = self.children[node].get(byte)
            if to is not None:
                found.add((to, edits))
            if not edits:
                found.add((node, 1))
                for skipped in self.children[node].values():
                    found.add((skipped, 1))
                    if byte in self.children[skipped]:
                        found.add((self.children[skipped][byte], 1))
        if any(self.stem[node] and not edits for node, edits in found):
            return -2
        key = frozenset(found)
        if not key:
            return -1
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        return self.numbers[key]

    def match(self, word: bytes) -> int:
        state, usual = 0, word in self.usual
        for byte in word:
            to = self.steps[state].get(byte)
            if to is None:
                to = self.steps[state][byte] = self.step(state, byte)
            if to < 0:
                return EXACT if to == -2 else NONE
            state = to
        ends = [(edits, self.ends[node]) for node, edits in self.states[state] if self.ends[node]]
        if any(not edits for edits, _ in ends):
            return EXACT
        if usual:
            return NONE
        # The last letter of a term may also be missing.
        ends += [(1, self.ends[to]) for node, edits in self.states[state] if not edits for to in self.children[node].values()]
        return CLOSE if any(length >= self.fuzzy for _, length in ends) else NONE


def quotations(raw: bytes) -> list[tuple[int, int]]:
    """Where quoted passages start and end; they begin and close within one line."""
    found, start, closing = [], 0, b""
    for mark in MARKS.finditer(raw):
        if mark[0] == b"\n":
            closing = b""
        elif not closing:
            start, closing = mark.end(), CLOSING.get(mark[0], b"")
        elif mark[0] == closing:
            found.append((start, mark.start()))
            closing = b""
    return found


def strengths(texts: pa.Array, lexicon: Lexicon, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's strongest window, its number of hits and how many of them are quoted."""
    best, hits, quoted = np.zeros(len(texts)), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for block in blocks(pc.utf8_lower(texts)):
        data = block.data
        starts, ends, row = words(data, block.offsets, LETTERS)
        _, one, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        kinds = np.fromiter((lexicon.match(raw[a:b]) for a, b in zip(starts[one].tolist(), ends[one].tolist())), np.int8, len(one))[back]
        at = np.flatnonzero(kinds)
        weight = WEIGHTS[kinds[at]]
        for text in np.unique(row[at]):
            low, high = block.offsets[text], block.offsets[text + 1]
            spans = np.array(quotations(raw[low:high]), np.int64).reshape(-1, 2) + low
            mine = np.flatnonzero(row[at] == text)
            # The last quotation that starts before a hit holds it if it ends after it.
            last = np.searchsorted(spans[:, 0], starts[at[mine]], "right") - 1
            inside = mine[(last >= 0) & (np.append(spans[:, 1], 0)[last] >= ends[at[mine]])]
            weight[inside] *= QUOTED
            quoted[block.first + text] += len(inside)
        total = np.concatenate([[0], np.cumsum(weight)])
        # Hits from each one up to the end of its window, within the same text.
        until = np.minimum(np.searchsorted(at, at + window), np.searchsorted(row[at], row[at], "right"))
        np.maximum.at(best, block.first + row[at], total[until] - total[:-1])
        np.add.at(hits, block.first + row[at], 1)
    return best, hits, quoted


def learn_lexicon(known: DataFrame, least_texts: int, purity: float, most: int, stem_letters: int) -> tuple[list[str], list[str], list[str]]:
    """Terms and stems found in toxic texts (at least ``least_texts``) and hardly in others, and words usual in others."""
    found = (known.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
             .filter(F.length("word") >= 3))
    pure = (F.col("toxic") >= least_texts) & (F.col("toxic") >= purity * F.col("texts"))
    counted = stored(found.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")), "vocabulary")
    terms = counted.filter(pure).orderBy(F.desc("toxic"), "word").limit(most)
    stems = (counted.filter(F.length("word") >= stem_letters)
             .withColumn("n", F.explode(F.sequence(F.lit(stem_letters), F.length("word"))))
             .groupBy(F.substring("word", F.lit(1), F.col("n")).alias("stem"))
             .agg(F.count("*").alias("words"), F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
             .filter(pure & (F.col("words") >= 5)).orderBy(F.desc("toxic"), "stem").limit(most))
    usual = counted.filter("texts > toxic").select("word")
    return [r.word for r in terms.collect()], [r.stem for r in stems.collect()], [r.word for r in usual.collect()]


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, window: int = 50, least_texts: int = 5,
                   purity: float = 0.9, most_terms: int = 2000, stem_letters: int = 4, fuzzy_letters: int = 4,
                   threshold: float = 0.5) -> DataFrame:
    """Score every document's whole text for toxicity.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic, 0: not) of documents to learn from; other rows
    are ignored. Lexicon and calibration rest on about ``sample_rows`` labelled texts, picked by
    hash. Returns one row per input row: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold``
    up), ``n_terms`` and ``n_quoted``. The lexicon holds ``most_terms`` terms and as many stems, those of most toxic texts
    first. Terms of ``fuzzy_letters`` letters or more may have one wrong letter, unless that makes a word which other texts use.

    Null and empty texts have no hits and get the lowest score. Repeated rows score alike. Without
    labels the lexicon is empty and all scores are equal. No table, no rows.
    """
    labelled = labels.filter("label IN (0, 1)").select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    every = max(1, labelled.count() // sample_rows)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    known = stored(rows.join(labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0), "doc_id").select("label", "text").distinct(), "known")
    terms, stems, usual = learn_lexicon(known, least_texts, purity, most_terms, stem_letters)
    model = docs.sparkSession.sparkContext.broadcast(frozenset(word.encode() for word in usual))

    def measure(batches):
        lexicon = Lexicon(terms, stems, fuzzy_letters, model.value)
        for batch in batches:
            best, hits, quoted = strengths(batch.column(1), lexicon, window)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best), pa.array(hits), pa.array(quoted)],
                                             ["id", "strength", "n_terms", "n_quoted"])

    kinds = "id long, strength double, n_terms long, n_quoted long"
    level = F.log1p(F.col("strength"))
    seen = np.array(known.select(F.col("label").cast("long"), "text").mapInArrow(measure, kinds)
                    .groupBy("id", F.round(level, 1)).count().collect(), float).reshape(-1, 3)
    intercept, slope = map(float, calibrate(seen[:, 1], seen[:, 0], seen[:, 2]))
    score = 1 / (1 + F.exp(-(level * slope + intercept)))
    return rows.mapInArrow(measure, kinds).select(
        F.col("id").alias("doc_id"), score.alias("score"), (score >= threshold).cast("int").alias("predicted"), "n_terms", "n_quoted")
