"""Language identification by cross-parsing against a suffix automaton per language.

A text is cut, greedily from the left, into the longest phrases that occur in a
language's sample. Text of the same language parses into few long phrases, other
text into many short ones; the language that needs the fewest wins. Suffix
automata hold every substring of the samples, so each byte costs one step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import attach, stored
from tradelens.llm.text import LOWER, blocks

SEPARATOR = 32
PLAIN = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, SEPARATOR)


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters A-Z lower-cased, other bytes above 127 as they are, and one space for all between."""
    plain = PLAIN[data]
    keep = np.ones(len(plain), bool)
    keep[1:] = (plain[1:] != SEPARATOR) | (plain[:-1] != SEPARATOR)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return plain[keep], kept[offsets]


def suffix_automaton(sample: bytes, codes: np.ndarray) -> np.ndarray:
    """Transitions of the smallest automaton of all substrings: ``table[state, code]``, 0 for none.

    State 1 is the start. ``codes`` numbers the bytes from 1; 0 is a byte that no sample has.
    """
    steps, link, length, last = [{}, {}], [0, 0], [0, 0], 1
    for byte in sample:
        new, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(1)
        while at and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at:
            to = steps[at][byte]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at and steps[at].get(byte) == to:
                    steps[at][byte] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    table = np.zeros((len(steps), int(codes.max()) + 1), np.int32)
    for state, out in enumerate(steps):
        for byte, to in out.items():
            table[state, codes[byte]] = to
    return table


def phrase_counts(table: np.ndarray, coded: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Phrases that each text needs. Texts are parsed in windows, side by side; each starts a phrase."""
    n_windows = -(-np.diff(offsets) // window)
    row = np.repeat(np.arange(len(n_windows)), n_windows)
    starts = offsets[:-1][row] + window * (np.arange(len(row)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows))
    sizes = np.minimum(offsets[1:][row] - starts, window)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    flat, width = table.ravel(), table.shape[1]
    first = table[1]
    state = np.ones(len(starts), np.int64)
    phrases = np.ones(len(starts), np.int64)
    live = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), "left")
    for step, n in enumerate(live):
        code = coded[starts[:n] + step]
        to = flat[state[:n] * width + code]
        ended = np.flatnonzero(to == 0)
        phrases[ended] += 1
        to[ended] = np.maximum(first[code[ended]], 1)  # a byte that the language lacks is a phrase of its own
        state[:n] = to
    return np.bincount(row[order], phrases, len(n_windows))


def joined(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer("".join(f"{x} " for x in lines).encode(), np.uint8)
    return letters(data, np.cumsum([0, *(len(x.encode()) + 1 for x in lines)]))


def automata(samples: list[list[str]], sample_bytes: int) -> tuple[np.ndarray, list[np.ndarray]]:
    plain = [joined(lines)[0][:sample_bytes] for lines in samples]
    codes = np.zeros(256, np.int64)
    used = np.unique(np.concatenate([*plain, np.array([SEPARATOR], np.uint8)]))
    codes[used] = np.arange(1, len(used) + 1)
    return codes, [suffix_automaton(x.tobytes(), codes) for x in plain]


def own_lines(samples: list[list[str]], sample_bytes: int, window: int) -> list[list[str]]:
    """Drop sample lines that another language's lines explain better, such as quoted passages.

    Each half of the lines is judged by automata of the other half.
    """
    kept: list[list[str]] = [[] for _ in samples]
    for half in (0, 1):
        codes, tables = automata([lines[1 - half::2] for lines in samples], sample_bytes // 2)
        for i, lines in enumerate(x[half::2] for x in samples):
            plain, offsets = joined(lines)
            counts = [phrase_counts(table, codes[plain], offsets, window) for table in tables]
            kept[i] += [line for line, best in zip(lines, np.argmin(counts, axis=0)) if best == i]
    return [mine or lines for mine, lines in zip(kept, samples)]


def learn_languages(known: DataFrame, sample_bytes: int, sample_rows: int, window: int) -> tuple[list[str], np.ndarray, list[np.ndarray]]:
    """Automata from about ``sample_rows`` texts and ``sample_bytes`` bytes of each language.

    The texts are picked by their hash, and so is the place in each long text that its piece comes from. The same
    table always gives the same sample.
    """
    piece = 4 * sample_bytes // sample_rows
    sizes = stored(known.groupBy("lang").count(), "sizes")
    every = F.greatest(F.lit(1), F.floor(F.col("count") / sample_rows))
    start = 1 + F.pmod(F.xxhash64(F.lit("start"), "text"), F.greatest(F.lit(1), F.length("text") - piece + 1))
    few = (attach(known, sizes, "lang", "inner").filter(F.pmod(F.xxhash64("text"), every) == 0)
           .select("lang", F.substring("text", start.cast("int"), F.lit(piece)).alias("text"))
           .distinct().orderBy("lang", "text").collect())
    names = sorted({r.lang for r in few})
    samples = [list(dict.fromkeys(line for r in few if r.lang == name for line in r.text.split("\n") if line.strip()))
               for name in names]
    rng = np.random.default_rng(0)
    samples = [[lines[i] for i in rng.permutation(len(lines))] for lines in samples]
    if not names:
        return [], np.zeros(256, np.int64), []
    return names, *automata(own_lines(samples, sample_bytes, window), sample_bytes)


def identify_languages(docs: DataFrame, known: DataFrame, sample_bytes: int = 40_000, sample_rows: int = 300,
                       window: int = 1024) -> DataFrame:
    """Predict the language of every document's whole text.

    ``known`` has ``text`` and ``lang`` of texts to learn from; rows with a null
    are ignored. Each language's automaton rests on a bounded sample:
    ``sample_rows`` texts, a piece of each from anywhere in it, and ``sample_bytes`` letters. Returns one row per input
    row: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the lead of the winner over the
    next language). Texts that are null or have no letter, and all texts if
    nothing is known, get ``und`` and 0. Ties go to the first language by name.
    """
    known = known.select("text", "lang").dropna()
    names, codes, tables = learn_languages(known, sample_bytes, sample_rows, window)
    model = docs.sparkSession.sparkContext.broadcast((names, codes, tables))

    def predict(batches):
        names, codes, tables = model.value
        for batch in batches:
            best, scores = [], []
            for block in blocks(batch.column(1)):
                plain, offsets = letters(block.data, block.offsets)
                coded = codes[plain]
                counts = np.array([phrase_counts(table, coded, offsets, window) for table in tables]).reshape(len(names), len(offsets) - 1)
                with np.errstate(invalid="ignore", divide="ignore"):
                    lead = 1 - np.partition(counts, 0, axis=0)[0] / np.partition(counts, 1, axis=0)[1] if len(names) > 1 \
                        else np.ones(counts.shape[1])
                for i in range(len(offsets) - 1):
                    text = block.data[block.offsets[i]:block.offsets[i + 1]]
                    lettered = names and (((LOWER[text] >= 97) & (LOWER[text] <= 122)).any()
                                          or any(c.isalpha() for c in text.tobytes().decode("utf-8", "replace")))
                    best.append(names[int(counts[:, i].argmin())] if lettered else "und")
                    scores.append(float(lead[i]) if lettered else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
