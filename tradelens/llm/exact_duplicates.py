"""Groups of identical texts by Grace hashing.

Texts are compared whole, in hash tables of bounded size:

1. Each task first collapses the copies among its own rows, so a text that fills
   a third of the corpus reaches the next step once per task, not once per row.
2. The texts left are dealt into buckets by hash, through files on shared storage. A bucket's task
   enters them in a table; when that is full, further new texts are written out.
3. What was written out is dealt again by another hash, until every bucket fits.

The tables are Python dicts: open addressing, where equal hashes are settled by
comparing the complete texts.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import stored

# ``entry`` names the copies of one text in one task. A line with a text stands for all of them: ``row`` and
# ``doc_id`` are those of the copy to keep, ``n`` is their number. Lines without a text are single documents.
LINES = "row long, doc_id long, entry long, text binary, n long"
SLICE = 1000
# So many buckets that also a small corpus is spread over all tasks.
LEAST_BUCKETS = 4096


def lines_of(batches):
    """The rows of Arrow batches as tuples, a slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield list(zip(*(column.to_pylist() for column in batch.slice(start, SLICE).columns)))


def as_batch(lines: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*lines) if lines else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def precedence(doc_id: int | None, row: int) -> tuple:
    """The copy with the greatest value stays: the largest doc_id (null lowest), then the later row."""
    return doc_id is not None, doc_id or 0, row


class Copies:
    """What is known of one text: the copy to keep, how many there are, and under which entries."""

    __slots__ = ("best", "n", "entries")

    def __init__(self):
        self.best, self.n, self.entries = (), 0, []

    def add(self, doc_id: int | None, row: int, n: int) -> None:
        self.best, self.n = max(self.best, precedence(doc_id, row)), self.n + n

    def keep(self) -> tuple:
        known, doc_id, row = self.best
        return row, doc_id if known else None


def collapse_copies(docs: DataFrame, table_bytes: int) -> DataFrame:
    """``LINES`` for every document, and one for each text that a task met (again after its table was full)."""
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("entry", pa.int64()), ("text", pa.binary()), ("n", pa.int64())])

    def collapse(batches):
        row = TaskContext.get().partitionId() << 33
        table, held = {}, 0

        def found():
            texts = list(table.items())
            for start in range(0, len(texts), SLICE):
                yield as_batch([(*copies.keep(), copies.entries[0], text, copies.n) for text, copies in texts[start:start + SLICE]], schema)

        for lines in lines_of(batches):
            members = []
            for doc_id, text in lines:
                copies = table.get(text)
                if copies is None:
                    copies = table[text] = Copies()
                    copies.entries.append(row)
                    held += len(text)
                copies.add(doc_id, row, 1)
                members.append((row, doc_id, copies.entries[0], None, None))
                row += 1
            yield as_batch(members, schema)
            if held > table_bytes:
                yield from found()
                table, held = {}, 0
        yield from found()

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(collapse, LINES)


def settle_buckets(texts: DataFrame, buckets: int, level: int, table_bytes: int) -> DataFrame:
    """Deal ``texts`` into buckets; per entry the copy to keep, the group's size and its SHA-256, or the line again if the table was full.

    A task takes its buckets one after another, each with a new table.
    """
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("entry", pa.int64()), ("text", pa.binary()),
                        ("n", pa.int64()), ("sha256", pa.binary())])

    def settled(table):
        for text, copies in table.items():
            digest = sha256(text).digest()
            for entry in copies.entries:
                yield *copies.keep(), entry, None, copies.n, digest

    def settle(batches):
        table, held, full, now = {}, 0, False, None
        for lines in lines_of(batches):
            out = []
            for bucket, row, doc_id, entry, text, n in lines:
                if bucket != now:
                    out += settled(table)
                    table, held, full, now = {}, 0, False, bucket
                copies = table.get(text)
                if copies is None:
                    full = full or bool(table) and held + len(text) > table_bytes
                    if full:
                        out.append((row, doc_id, entry, text, n, None))
                        continue
                    copies = table[text] = Copies()
                    held += len(text)
                copies.add(doc_id, row, n)
                copies.entries.append(entry)
            yield as_batch(out, schema)
        yield as_batch(list(settled(table)), schema)

    dealt = texts.select(F.pmod(F.xxhash64(F.lit(level), "text"), F.lit(buckets)).alias("bucket"), *texts.columns)
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(settle, f"{LINES}, sha256 binary")


def exact_duplicate_groups(docs: DataFrame, table_bytes: int = 64 << 20) -> DataFrame:
    """Name each document's group of identical texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``keep_id`` (doc_id of the copy that stays, the
    largest), ``group_size``, ``kept`` and ``text_sha256``. ``table_bytes`` bounds the
    texts that one task holds; a single longer text is held alone.

    A null text equals an empty one; white space and case count. A null doc_id
    ranks lowest. Of rows that repeat doc_id and text, one is kept. No table, no rows.
    """
    lines = stored(collapse_copies(docs, table_bytes), "copies")
    texts, settled, level = lines.filter("text IS NOT NULL"), None, 0
    while True:
        left = texts.agg(F.sum(F.octet_length("text"))).first()[0]
        if left is None and settled is not None:
            break
        buckets = max(LEAST_BUCKETS, 2 * (left or 0) // table_bytes)
        outcome = stored(settle_buckets(texts, buckets, level, table_bytes), "buckets")
        done = outcome.filter("text IS NULL").select("entry", F.col("row").alias("_row"), F.col("doc_id").alias("keep_id"),
                                                     F.col("n").alias("group_size"), "sha256")
        settled = done if settled is None else settled.unionByName(done)
        texts, level = outcome.filter("text IS NOT NULL").drop("sha256"), level + 1
    return lines.filter("text IS NULL").select("row", "doc_id", "entry").join(settled, "entry").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("_row")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))
