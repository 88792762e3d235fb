"""Per-document counts that describe the form of a text, not its meaning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.text import blocks, lines, repeats, span_hashes, sums_by_row, window_hashes, words

WINDOW = 5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_punctuation", "n_lines"]


def count_texts(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` for each text.

    ``word_chars`` are code points in words. ``n_dup_lines`` are lines with a
    word that equal an earlier line. ``n_repeat_words`` are words inside any
    run of five words that occurs twice or more, the first occurrence included.
    """
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    for data, offsets, first in ((b.data, b.offsets, b.first) for b in blocks(texts)):
        n = len(offsets) - 1
        starts, ends, row = words(data, offsets)
        hashed = span_hashes(data, starts, ends)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] = 1
        inside[ends[ends < len(data)]] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8)
        runs, at = window_hashes(hashed, row, WINDOW)
        several, _ = repeats(runs, row[at])
        covered = np.zeros(len(starts) + 1, np.int64)
        np.add.at(covered, at[several], 1)
        np.add.at(covered, at[several] + WINDOW, -1)
        line_starts, line_ends, line_row = lines(data, offsets)
        _, later_line = repeats(span_hashes(data, line_starts, line_ends), line_row)
        _, later_word = repeats(hashed, row)
        count = lambda rows: np.bincount(rows, minlength=n)
        out[first:first + n] = np.column_stack([
            count(row), sums_by_row(inside.astype(bool) & ((data & 0xC0) != 0x80), offsets),
            sums_by_row(SYMBOLS[data], offsets), count(line_row[later_line]),
            count(row[np.cumsum(covered[:-1]) > 0]), count(row[~later_word]),
            sums_by_row(PUNCTUATION[data], offsets), count(line_row)])
    return out


def measure(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The columns ``carry`` of each row of ``docs`` with the counts of its text (null: empty)."""
    rows = docs.select(*carry, F.col("text").alias("measured_text"))

    def count(batches):
        for batch in batches:
            found = count_texts(batch.column(len(carry)))
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [pa.array(c) for c in found.T], carry + COUNTS)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(count, ", ".join([kinds] * bool(kinds) + [f"{c} long" for c in COUNTS]))
