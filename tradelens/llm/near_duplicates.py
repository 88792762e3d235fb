"""Near-duplicate documents by bottom-k sketches of one hash function.

Documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least ``percent``/100. The search runs in five steps:

1. Hash each text's shingles once; keep the ``k`` smallest values as its
   sketch. Equal sets become one entry from here on, however many copies exist.
2. Build inverted lists of the retained values. Two similar sets share most of
   their sketch, so each set needs listing only under its rarest values; a
   passage that very many documents contain yields no list for them.
3. Lists with the same smallest member form a block, and each set joins a block
   once. Large blocks are cut into chunks that meet in pairs.
4. In each block the union of two sketches estimates the similarity, and pairs
   that may pass are compared on their full shingle sets. Only links that
   connect something new are kept, so a group of n copies gives n - 1 links.
5. Connected components of the links name each document's group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.components import components
from tradelens.llm.tables import attach, stored
from tradelens.llm.text import LOWER, blocks, mixed, span_hashes, window_hashes, words

# Standard deviations by which an estimate may miss; about one pair in two million misses by more.
MARGIN = 5.0
# Sets of a block that one task compares with as many others.
CHUNK_SETS = 2048


def shingle_sets(texts: pa.Array, size: int):
    """Each text's sorted distinct shingle hashes (letters A-Z lower-cased).

    A text of fewer than ``size`` words has its whole word sequence as one
    shingle; one without words has none.
    """
    for block in blocks(texts):
        data = LOWER[block.data]
        starts, ends, row = words(data, block.offsets)
        hashed = span_hashes(data, starts, ends)
        shingles, at = window_hashes(hashed, row, size)
        n_rows = len(block.offsets) - 1
        first_word = np.searchsorted(row, np.arange(n_rows + 1))
        first = np.searchsorted(at, first_word)
        for i in range(n_rows):
            if first[i] < first[i + 1]:
                yield np.unique(shingles[first[i]:first[i + 1]])
            elif first_word[i] < first_word[i + 1]:
                short = hashed[first_word[i]:first_word[i + 1]]
                yield window_hashes(short, np.zeros(len(short)), len(short))[0] + np.uint64(len(short))
            else:
                yield np.zeros(0, np.uint64)


def set_digest(values: np.ndarray) -> bytes:
    """16 bytes that name a set; order doesn't matter."""
    return (int(mixed(values).sum(dtype=np.uint64)).to_bytes(8, "big")
            + int(mixed(values ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)).to_bytes(8, "big"))


def sketch_documents(docs: DataFrame, size: int, k: int) -> DataFrame:
    """Per document: ``doc_id``, ``set_id`` (null: no shingle), ``n_shingles`` and ``sketch``."""
    def sketch(batches):
        for batch in batches:
            ids, counts, sketches = [], [], []
            for values in shingle_sets(batch.column(1), size):
                ids.append(set_digest(values) if len(values) else None)
                counts.append(len(values))
                sketches.append(values[:k].view(np.int64))
            offsets = np.cumsum([0, *map(len, sketches)], dtype=np.int32)
            flat = np.concatenate([*sketches, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                ["doc_id", "set_id", "n_shingles", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        sketch, "doc_id long, set_id binary, n_shingles long, sketch array<long>")


def list_length(k: int, percent: int):
    """How many of a set's rarest retained values need a list.

    Two similar sets must share more of their sketches than either leaves
    unlisted. Of ``k`` values of a larger set, the number shared is binomial. A
    sketch that holds a whole set of n shares at least ``percent`` of n with
    another whole set. A similar set that is larger than ``k`` has up to
    100 n / ``percent`` values, and its sketch may lack what exceeds ``k``.
    """
    p = percent / 100
    shared = max(1, math.floor(k * p - MARGIN * math.sqrt(k * p * (1 - p))))
    size = F.size("sketch")
    with_larger = F.greatest(F.ceil(k - size * (100 - percent) / percent), F.lit(shared))
    return F.when(size < k, size - F.least(F.ceil(size * percent / 100), with_larger) + 1).otherwise(k - shared + 1)


def candidate_blocks(sets: DataFrame, k: int, percent: int) -> DataFrame:
    """Rows ``block`` and ``set_id``: any two similar sets meet in one block at least."""
    frequent = stored(sets.select(F.explode("sketch").alias("value")).groupBy("value").count()
                      .filter("count > 1"), "values")
    entries = attach(sets.select("set_id", F.size("sketch").alias("size"), list_length(k, percent).alias("lists"),
                                 F.explode("sketch").alias("value")), frequent, "value", "inner")
    # Values of one set only come first by rarity; they need no list but take their place.
    ranked = entries.groupBy("set_id").agg(
        F.first("lists").alias("lists"), F.first("size").alias("size"),
        F.array_sort(F.collect_list(F.struct("count", "value"))).alias("found"))
    room = F.col("lists") - F.col("size") + F.size("found")
    listed = stored(ranked.filter(room > 0).select("set_id", F.explode(F.slice("found", 1, room)).alias("e"))
                    .select("set_id", F.col("e.value").alias("value")), "lists")
    heads = listed.groupBy("value").agg(F.min("set_id").alias("block"), F.count("*").alias("n")).filter("n > 1")
    return listed.join(heads.drop("n"), "value").select("block", "set_id").distinct()


class Meetings:
    """For one set of a block, the others that could be similar: those that share a value
    which few sets hold, or so many common values that these alone are enough.

    Sets that repeat the same boilerplate share it with all others. They are summed up by which common values
    they hold, and don't meet unless that makes them similar.
    """

    FEW = 32

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, starts: np.ndarray, percent: int):
        self.sizes, self.percent = sizes, percent
        self.holders = np.bincount(codes)
        self.lists = np.cumsum(self.holders) - self.holders
        self.owners = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(codes, kind="stable")]
        common = np.split(codes[self.holders[codes] > self.FEW],
                          np.cumsum(np.add.reduceat(self.holders[codes] > self.FEW, starts[:-1], dtype=np.int64))[:-1])
        kinds: dict[bytes, int] = {}
        self.kind = np.array([kinds.setdefault(values.tobytes(), len(kinds)) for values in common])
        _, first = np.unique(self.kind, return_index=True)
        self.held = np.concatenate([common[i] for i in first])
        self.ends = np.cumsum([len(common[i]) for i in first])

    def with_set(self, one: int, own: np.ndarray, marked: np.ndarray, waiting: np.ndarray) -> np.ndarray:
        """The members of ``waiting`` to compare with set ``one``, whose values ``own`` are ``marked``."""
        total = np.concatenate([[0], np.cumsum(marked[self.held])])[np.concatenate([[0], self.ends])]
        shared = np.diff(total)[self.kind[waiting]]
        enough = 100 * shared >= self.percent * (self.sizes[waiting] + self.sizes[one] - shared)
        rare = own[self.holders[own] <= self.FEW]
        lengths = self.holders[rare]
        places = np.repeat(self.lists[rare] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        met = np.zeros(len(self.sizes), bool)
        met[self.owners[places]] = True
        return waiting[enough | met[waiting]]


def block_links(sets: list[np.ndarray], k: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar sets of one block, compared on full sets.

    Starting from any set, its similar ones are searched among all sets not
    reached yet, then theirs, and so on.
    """
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    sketches = np.full((len(sets), k), -1)
    for i, n in enumerate(np.minimum(sizes, k)):
        sketches[i, :n] = codes[starts[i]:starts[i] + n]  # codes keep the order of the hashes
    last = np.where(sizes <= k, len(values), sketches.max(axis=1))  # up to here a sketch is complete
    meetings = Meetings(codes, sizes, starts, percent)
    waiting, links = np.arange(len(sets)), []
    marked = np.zeros(len(values) + 1, bool)
    while len(waiting):
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            one = front.pop()
            own = codes[starts[one]:starts[one + 1]]
            marked[own] = True
            near = meetings.with_set(one, own, marked, waiting)
            near = near[100 * np.minimum(sizes[near], sizes[one]) >= percent * np.maximum(sizes[near], sizes[one])]
            other = sketches[near]
            bound = np.minimum(last[near], last[one])[:, None]
            inside = (other >= 0) & (other <= bound)
            shared = (marked[other] & inside).sum(axis=1)
            union = inside.sum(axis=1) + np.searchsorted(own, bound[:, 0], "right") - shared
            p = percent / 100
            near = near[shared >= union * p - MARGIN * np.sqrt(union * p * (1 - p))]
            hits = []
            for i in near:
                common = int(marked[codes[starts[i]:starts[i + 1]]].sum())
                if 100 * common >= percent * (sizes[one] + sizes[i] - common):
                    hits.append(i)
            marked[own] = False
            links += [(one, i) for i in hits]
            front += hits
            if hits:
                waiting = waiting[~np.isin(waiting, hits)]
    return links


def verified_links(docs: DataFrame, sets: DataFrame, blocks_: DataFrame, size: int, k: int, percent: int,
                   chunk_bytes: int) -> DataFrame:
    """Links ``a``, ``b`` between set ids, confirmed on the full shingle sets of the texts."""
    member = stored(sets.join(blocks_.select("set_id").distinct(), "set_id", "left_semi")
                    .select("set_id", "doc_id", "n_shingles"), "members")

    def full_sets(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column(0), size))
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_digest(s) for s in found], pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())],
                ["set_id", "shingles"])

    # A doc_id can stand for several texts, so rows are matched by the set again.
    texts = attach(docs.select(F.col("doc_id").cast("long"), "text"), member.select("doc_id").distinct(), "doc_id", "left_semi")
    full = (texts.select("text").mapInArrow(full_sets, "set_id binary, shingles binary")
            .groupBy("set_id").agg(F.first("shingles").alias("shingles")))
    sized = stored(blocks_.join(member.select("set_id", "n_shingles"), "set_id"), "sized")
    needed = F.ceil(F.greatest(F.sum("n_shingles") * 8 / chunk_bytes, F.count("*") / CHUNK_SETS)).cast("int")
    large = stored(sized.groupBy("block").agg(needed.alias("chunks")).filter("chunks > 1"), "large-blocks")
    placed = attach(sized, large, "block").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("set_id"), "chunks").cast("int"))
    meetings = placed.select("set_id", "block", "part", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    rows = stored(meetings.select("set_id", "block", F.least("part", "other").alias("low"),
                                  F.greatest("part", "other").alias("high")).join(full, "set_id"), "blocks")

    def compare(pdf):
        ids = pdf["set_id"].tolist()
        found = block_links([np.frombuffer(s, np.uint64) for s in pdf["shingles"]], k, percent)
        return type(pdf)({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]})

    return rows.groupBy("block", "low", "high").applyInPandas(compare, "a binary, b binary")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 75, k: int = 64,
                          chunk_bytes: int = 16 << 20) -> DataFrame:
    """Name each document's group of near duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id that links lead to, its own included) and ``kept`` (true
    where both are equal).

    Null, empty and blank texts have no shingle and link to nothing. Rows that
    repeat a doc_id with equal text get equal results. A null doc_id counts as
    larger than any other, and its row is kept only without a group. No table,
    no rows.
    """
    hashed = stored(sketch_documents(docs, size, k), "sketches")
    sets = stored(hashed.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "sets")
    met = stored(candidate_blocks(sets, k, percent), "blocks")
    links = verified_links(docs, sets, met, size, k, percent, chunk_bytes)
    reached = components(links)
    named = stored(sets.select("set_id", "doc_id").join(reached, F.col("set_id") == F.col("item"), "left")
                   .select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root")), "roots")
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = stored(named.join(lowest, "root").select("set_id", "component_id"), "groups")
    out = attach(hashed.select("doc_id", "n_shingles", "set_id"), groups, "set_id")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
