"""Short codes for vectors: product quantization in whole numbers.

A vector is cut into parts, and each part is coded by its nearest entry in that
part's codebook, which k-means rounds adapt to the data. Finding the nearest entry is the costly step.
It goes by grid cells: for the box of a part's cell, the smallest and largest
distance to every entry are known, and an entry whose smallest exceeds another's
largest can't be the nearest anywhere in the box. The entries left are remembered for
each cell, and only they are compared with the part itself, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.vectors import matrix

BLOCK = 1024


class Nearest:
    """The nearest of ``entries`` for points, with a memory of which entries matter in which grid cell."""

    MOST_CELLS = 1 << 17

    def __init__(self, entries: np.ndarray, width: int):
        self.entries, self.width, self.known = entries, width, {}

    def distance_bounds(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest squared distance between each cell's box and each entry."""
        near, far = np.zeros((2, len(cells), len(self.entries)), np.int64)
        for steps, values in zip(cells.T, self.entries.T):
            distinct, at = np.unique(steps, return_inverse=True)
            low = distinct[:, None] * self.width - values
            high = low + self.width - 1
            near += (np.maximum(np.maximum(low, -high), 0) ** 2)[at]
            far += (np.maximum(abs(low), abs(high)) ** 2)[at]
        return near, far

    def possible(self, points: np.ndarray) -> np.ndarray:
        """For each point, which entries are nearest to some place in its cell."""
        cells = points // self.width
        names = [cell.tobytes() for cell in cells]
        if len(self.known) > self.MOST_CELLS:
            self.known.clear()
        new = {name: i for i, name in enumerate(names) if name not in self.known}
        if new:
            near, far = self.distance_bounds(cells[list(new.values())])
            left = np.packbits(near <= far.min(axis=1, keepdims=True), axis=1)
            self.known.update(zip(new, map(bytes, left)))
        bits = np.frombuffer(b"".join(map(self.known.__getitem__, names)), np.uint8).reshape(len(names), -1)
        return np.unpackbits(bits, axis=1, count=len(self.entries))

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry (of equal ones the first) and its squared distance."""
        point, entry = np.nonzero(self.possible(points))
        distance = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, np.searchsorted(point, np.arange(len(points))))
        hits = np.flatnonzero(distance == least[point])
        _, first = np.unique(point[hits], return_index=True)
        return entry[hits[first]], least


def assigned(batches, codebooks: np.ndarray, width: int):
    """Per block of rows: the Arrow batch, its parts (part, row, position), their entries and squared distances."""
    finders = [Nearest(entries, width) for entries in codebooks]
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            block = batch.slice(start, BLOCK)
            parts = matrix(block.column(0)).reshape(len(block), len(codebooks), -1).swapaxes(0, 1)
            found = [finder.find(part) for finder, part in zip(finders, parts)]
            yield block, parts, np.array([entry for entry, _ in found]), np.array([distance for _, distance in found])


def first_codebooks(vectors: DataFrame, parts: int, size: int) -> np.ndarray | None:
    """The parts of the ``size`` smallest vec_ids' vectors (of a repeated vec_id the smallest vector)."""
    ids = [r[0] for r in vectors.select("vec_id").filter("vec_id IS NOT NULL").distinct().orderBy("vec_id").limit(size).collect()]
    if not ids:
        return None
    rows = vectors.filter(F.col("vec_id") <= ids[-1]).groupBy("vec_id").agg(F.min("x").alias("x")).orderBy("vec_id").collect()
    return np.array([r.x for r in rows], np.int64).reshape(len(rows), parts, -1).swapaxes(0, 1)


def improved(vectors: DataFrame, codebooks: np.ndarray, cell: int) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts assigned to them; unused entries stay.

    Each task adds up its own parts, so the driver gets one row per entry.
    """
    parts, size, length = codebooks.shape
    schema = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))])

    def totals(batches):
        count, total = np.zeros((parts, size), np.int64), np.zeros((parts, size, length), np.int64)
        for _, points, entry, _ in assigned(batches, codebooks, cell):
            for part in range(parts):
                np.add.at(count[part], entry[part], 1)
                np.add.at(total[part], entry[part], points[part])
        part, used = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(used, pa.int32()), pa.array(count[part, used]),
                                          pa.array(list(total[part, used]), pa.list_(pa.int64()))], schema=schema)

    sums = vectors.select("x").mapInArrow(totals, "part int, entry int, n long, total array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(length)]).alias("total"))
    out = codebooks.copy()
    for row in sums.collect():
        out[row.part, row.entry] = np.array(row.total) // row.n
    return out


def learn_codebooks(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4, cell: int = 32) -> np.ndarray | None:
    """Codebooks (part, entry, position) for the whole-number vectors ``x`` of ``vectors``, from all its rows.

    They start as the vectors of the ``size`` smallest vec_ids; fewer vectors make
    fewer entries, none make no codebooks. ``cell`` is the width of a grid cell: it affects the time, not the result.
    Pass a stored table, as every round reads it again.
    """
    codebooks = first_codebooks(vectors, parts, size)
    for _ in range(rounds if codebooks is not None else 0):
        codebooks = improved(vectors, codebooks, cell)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, cell: int = 32) -> DataFrame:
    """Add to each row of ``vectors`` its ``code`` (one byte per part) and ``error``, the squared distance from what the code stands for."""
    if codebooks.shape[1] > 256:
        raise ValueError("a code has one byte per part, so a codebook holds 256 entries at most")
    kept = [c for c in vectors.columns if c not in ("x", "code", "error")]

    def encode(batches):
        for block, _, entry, distance in assigned(batches, codebooks, cell):
            codes = [code.tobytes() for code in entry.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*block.columns[1:], pa.array(codes, pa.binary()), pa.array(distance.sum(axis=0))],
                                             [*kept, "code", "error"])

    rows = vectors.select("x", *kept)
    return rows.mapInArrow(encode, rows.drop("x").schema.add("code", "binary").add("error", "long"))
