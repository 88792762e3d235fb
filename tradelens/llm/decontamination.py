"""Find benchmark items in training documents: BM25 retrieval, then an overlap check.

Every passage of every document is a query against an inverted index of the
benchmark items. Impacts are scaled so that an item's own text scores 1. The
index keeps, for each term, the largest impact in each block of items; as in
block-max WAND, a block is scored only where these bounds can reach the
threshold, here for many passages at once. What is retrieved counts as a leak
if the passage also repeats enough of both the item's question and its answer.

Items of similar length share an index, and its passages are twice as long as
they are, so that one passage at least holds the whole of an item.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import stored
from tradelens.llm.text import LOWER, Words, blocks, span_hashes, window_hashes, words

BLOCK_ITEMS = 8
# Pairs of a passage and a block of items whose bounds are held at once.
CELLS = 1 << 20
K1, B = 1.2, 0.75
GRAM = 3


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Words]:
    """Hashes of the words, letters and digits only, A-Z lower-cased."""
    found = words(data, offsets, WORD_BYTES)
    return span_hashes(data, found.starts, found.ends), found


WORD_BYTES = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])


class ItemIndex:
    """Inverted index, with block maxima, of the items that are searched in passages of one length.

    ``items`` are the word hashes of the whole benchmark, ``df`` says how many of them hold a word, and ``used`` are
    the places of those to index.
    """

    def __init__(self, items: list[np.ndarray], df: Counter, used: list[int], answer_share: float, passage_words: int, threshold: float):
        self.used, self.passage_words = used, passage_words
        mean = np.mean([len(x) for x in items])
        rows = []
        for i, item in enumerate(items[k] for k in used):
            tf = Counter(item.tolist())
            impact = {t: math.log(1 + (len(items) - df[t] + 0.5) / (df[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(item) / mean))
                      for t, n in tf.items()}
            rows += [(t, i, x / sum(impact.values())) for t, x in impact.items()]
        rows.sort()
        self.terms = np.array(sorted({t for t, _, _ in rows}), np.uint64)
        at = np.searchsorted(self.terms, np.array([t for t, _, _ in rows], np.uint64))
        self.item = np.array([i for _, i, _ in rows], np.int64)
        self.impact = np.array([x for _, _, x in rows])
        self.width = len(used) + BLOCK_ITEMS
        self.places = at * self.width + self.item
        self.n_blocks = -(-len(used) // BLOCK_ITEMS)
        # Each item's most frequent words together can't reach the threshold. So a passage must hold one of its
        # others, and only these are looked up; the frequent ones count with the most they add in a block.
        order = np.lexsort((self.impact, self.item))
        below = np.cumsum(self.impact[order])
        start = np.searchsorted(self.item[order], np.arange(len(used)))
        below -= np.concatenate([[0], below])[start][self.item[order]]
        usual = np.zeros(len(at), bool)
        usual[order] = below < threshold / 2
        added = np.bincount(self.item[usual], self.impact[usual], self.n_blocks * BLOCK_ITEMS)
        self.usual_most = added.reshape(-1, BLOCK_ITEMS).max(axis=1)
        telling = np.flatnonzero(~usual)
        _, first = np.unique(at[telling] * (len(used) + 1) + self.item[telling] // BLOCK_ITEMS, return_index=True)
        self.block_starts = np.searchsorted(at[telling][first], np.arange(len(self.terms) + 1))
        self.block = self.item[telling][first] // BLOCK_ITEMS
        self.block_most = np.maximum.reduceat(self.impact[telling], first) if len(first) else np.zeros(0)
        cut = [max(1, round(len(items[k]) * (1 - answer_share))) for k in used]
        self.parts = [(grams(items[k][:c]), grams(items[k][c:])) for k, c in zip(used, cut)]

    def retrieve(self, passage: np.ndarray, term: np.ndarray, n: int, threshold: float) -> list[tuple[int, int, float]]:
        """(passage, item, score) of all items that score at least ``threshold``.

        ``passage`` and ``term`` are the distinct terms of ``n`` passages, in order of passage.
        """
        first, found = np.searchsorted(passage, np.arange(n + 1)), []
        at_once = max(1, CELLS // self.n_blocks)
        for low in range(0, n, at_once):
            high = min(n, low + at_once)
            own = slice(first[low], first[high])
            entry, where = spread(self.block_starts[term[own]], self.block_starts[term[own] + 1])
            cells = (passage[own][where] - low) * self.n_blocks + self.block[entry]
            bound = np.bincount(cells, self.block_most[entry], (high - low) * self.n_blocks) + np.tile(self.usual_most, high - low)
            for cell in np.flatnonzero(bound >= threshold - 1e-9).tolist():
                one, block = low + cell // self.n_blocks, cell % self.n_blocks
                place = term[first[one]:first[one + 1]] * self.width + block * BLOCK_ITEMS
                entry, _ = spread(np.searchsorted(self.places, place), np.searchsorted(self.places, place + BLOCK_ITEMS))
                score = np.bincount(self.item[entry] - block * BLOCK_ITEMS, self.impact[entry], BLOCK_ITEMS)
                found += [(one, block * BLOCK_ITEMS + int(k), float(score[k])) for k in np.flatnonzero(score >= threshold - 1e-9)]
        return found


def item_indexes(texts: list[str], answer_share: float, passage_words: int, threshold: float) -> list[ItemIndex]:
    """Indexes of all items; passages are doubled until an item fits into half of one."""
    items = [hashed_words(LOWER[np.frombuffer(t.encode(), np.uint8)], np.array([0, len(t.encode())]))[0] for t in texts]
    df = Counter(x for item in items for x in set(item.tolist()))
    by_length: dict[int, list[int]] = {}
    for i, item in enumerate(items):
        halves = max(1, -(-len(item) // (passage_words // 2)))
        by_length.setdefault(passage_words << (halves - 1).bit_length(), []).append(i)
    return [ItemIndex(items, df, used, answer_share, n, threshold) for n, used in sorted(by_length.items())]


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges, and which range each one is from."""
    n = ends - starts
    where = np.repeat(np.arange(len(starts)), n)
    return np.arange(len(where)) - np.repeat(np.cumsum(n) - n, n) + starts[where], where


def grams(hashes: np.ndarray) -> np.ndarray:
    size = min(GRAM, len(hashes))
    return np.unique(window_hashes(hashes, np.zeros(len(hashes)), size)[0]) if size else hashes


def overlap(part: np.ndarray, seen: np.ndarray) -> float:
    return float(np.isin(part, seen).mean()) if len(part) else 1.0


def search(texts: pa.Array, indexes: list[ItemIndex], threshold: float, least_overlap: float):
    """(row, item, score, question overlap, answer overlap) of the best passage for each leak."""
    for block in blocks(texts):
        hashes, found = hashed_words(LOWER[block.data], block.offsets)
        first_word = np.searchsorted(found.row, np.arange(len(block.offsets)))
        for index in indexes:
            if len(hashes) and len(index.terms):
                for row, *leak in search_passages(hashes, found.row, first_word, index, threshold, least_overlap):
                    yield block.first + row, *leak


def search_passages(hashes: np.ndarray, rows: np.ndarray, first_word: np.ndarray, index: ItemIndex, threshold: float, least_overlap: float):
    """The same for the words of one block and the items of one index."""
    # Passages start every half passage within a document, so neighbours overlap.
    step = index.passage_words // 2
    n_steps = -(-np.diff(first_word) // step)
    first_step = np.concatenate([[0], np.cumsum(n_steps)])
    half = first_step[rows] + (np.arange(len(hashes)) - first_word[rows]) // step
    term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[term] == hashes)
    half, term, row = half[known], term[known], rows[known]
    second = half > first_step[row]  # a half belongs to the passage before it too
    keys = np.unique(np.concatenate([half * len(index.terms) + term, (half[second] - 1) * len(index.terms) + term[second]]))
    best: dict = {}
    for passage, item, score in index.retrieve(keys // len(index.terms), keys % len(index.terms), int(first_step[-1]), threshold):
        row = int(np.searchsorted(first_step, passage, "right")) - 1
        start = first_word[row] + (passage - first_step[row]) * step
        around = slice(max(first_word[row], start - step), min(first_word[row + 1], start + 3 * step))
        seen = grams(hashes[around])
        question, answer = (overlap(part, seen) for part in index.parts[item])
        if min(question, answer) >= least_overlap and (question + answer, score) > best.get((row, item), (0.0, 0.0, 0.0, 0.0))[:2]:
            best[row, item] = (question + answer, score, question, answer)
    for (row, item), (_, score, question, answer) in best.items():
        yield row, index.used[item], score, question, answer


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, least_overlap: float = 0.5, passage_words: int = 128,
               answer_share: float = 0.3, items_at_once: int = 20_000) -> DataFrame:
    """Benchmark items found in documents, one row per document row and item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``, where the last
    ``answer_share`` of the words is taken as the answer. Returns ``doc_id``, ``item_id``, ``score`` (BM25,
    1 for the item's whole text), ``question_overlap`` and ``answer_overlap`` (shares of word triples).

    The index holds ``items_at_once`` items; a larger benchmark is searched in several passes over
    the documents. ``passage_words`` is the shortest passage; items of more than half as many words are searched
    in longer ones. Null and blank texts match nothing. Repeated items and repeated
    rows are each reported. Without items or documents there are no rows.
    """
    items = stored(items.select(F.col("item_id").cast("long"), "text").filter(F.length(F.trim("text")) > 0), "items")
    passes = max(1, math.ceil(items.count() / items_at_once))

    def one_pass(part: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).orderBy("item_id", "text").collect()
        model = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(
            ([r.item_id for r in rows], item_indexes([r.text for r in rows], answer_share, passage_words, threshold))))

        def leaks(batches):
            ids, indexes = cloudpickle.loads(model.value)
            for batch in batches:
                found = list(search(batch.column(1), indexes, threshold, least_overlap))
                row, item, *figures = zip(*found) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array([ids[i] for i in item], pa.int64()),
                     *(pa.array(f, pa.float64()) for f in figures)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            leaks, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")

    return reduce(DataFrame.unionByName, map(one_pass, range(passes)))
