"""Token ids in length-delimited binary records with checksums and an offset index.

Each file is a run of records: the payload's length (8 bytes), its masked
checksum (4), the payload and its masked checksum (4), all little-endian; the
checksums are CRC-32C. This is the framing of TFRecord files. A payload is one
document's token ids, two bytes each while the vocabulary allows it, else four.

The index is a Parquet table with one row per document: its file, the offset of
its record and the payload's length. It is committed by Spark after the record
files are complete, so files of failed or repeated attempts are never read, and
readers can fetch documents in any order.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from array import array
from codecs import charmap_decode
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer

from tradelens.llm.tables import attach, work_folder
from tradelens.sources.folders import full_address, opened

# Bytes of a record that are checksummed in one go.
CHUNK = 1024
INDEX = "doc_id long, part int, file string, offset long, length long"


def checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    """What CRC-32C does to each byte of its state: followed by 0 to 3 zero bytes, and by ``CHUNK`` ones."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1)
    tables = [table]
    for _ in range(3):
        tables.append((tables[-1] >> 8) ^ table[tables[-1] & 255])
    far = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(CHUNK):
        far = (far >> 8) ^ table[far & 255]
    return np.array(tables), far


# Plain values, which are sent along with the functions that use them.
TABLES, FAR = checksum_tables()


def checksum_states(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, state: int) -> np.ndarray:
    """CRC-32C states after many byte spans, computed side by side, four bytes a step."""
    order = np.argsort(-sizes, kind="stable")
    at, left = starts[order].copy(), sizes[order]
    crc = np.full(len(order), state, np.uint32)
    for live in np.searchsorted(-(left // 4), -np.arange(int(left.max(initial=0)) // 4), "left"):
        here = at[:live]
        x = crc[:live].copy()
        crc[:live] = (TABLES[3][(x & 255) ^ data[here]] ^ TABLES[2][((x >> 8) & 255) ^ data[here + 1]]
                      ^ TABLES[1][((x >> 16) & 255) ^ data[here + 2]] ^ TABLES[0][(x >> 24) ^ data[here + 3]])
        at[:live] += 4
    for k in range(3):
        some = np.flatnonzero(left % 4 > k)
        crc[some] = (crc[some] >> 8) ^ TABLES[0][(crc[some] & 255) ^ data[at[some] + k]]
    out = np.empty_like(crc)
    out[order] = crc
    return out


def masked_checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of many byte spans.

    All chunks of all spans are summed side by side, so one long span doesn't
    take many steps of its own. The states are then moved past the later chunks and added.
    """
    crc = checksum_states(data, starts, sizes % CHUNK, 0xFFFFFFFF)
    chunks = sizes // CHUNK
    first = np.cumsum(chunks) - chunks
    span = np.repeat(np.arange(len(sizes)), chunks)
    begins = (starts + sizes % CHUNK)[span] + CHUNK * (np.arange(len(span)) - first[span])
    states = checksum_states(data, begins, np.full(len(span), CHUNK), 0)
    live = np.arange(len(sizes))
    for step in range(int(chunks.max(initial=0))):
        live = live[chunks[live] > step]
        x = crc[live]
        crc[live] = FAR[0][x & 255] ^ FAR[1][(x >> 8) & 255] ^ FAR[2][(x >> 16) & 255] ^ FAR[3][x >> 24] ^ states[first[live] + step]
    crc = ~crc
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def framed(payloads: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The payloads as records, and the length of each record."""
    sizes = np.array([len(p) for p in payloads], np.int64)
    body = np.frombuffer(b"".join(payloads), np.uint8)
    lengths = sizes.astype("<u8").view(np.uint8)
    heads = masked_checksums(lengths, np.arange(len(sizes)) * 8, np.full(len(sizes), 8))
    tails = masked_checksums(body, np.cumsum(sizes) - sizes, sizes)
    head = np.column_stack([lengths.reshape(-1, 8), heads.astype("<u4").view(np.uint8).reshape(-1, 4)])
    tail = tails.astype("<u4").view(np.uint8).reshape(-1, 4)
    return b"".join(chain.from_iterable((h.tobytes(), p, t.tobytes()) for h, p, t in zip(head, payloads, tail))), sizes + 16


# How a byte-level pre-tokenizer cuts text into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Latin, Greek, Cyrillic and general punctuation, whose character classes no longer change between Unicode versions.
SETTLED = regex.compile(r"[\x00-\u052f\u2010-\u2027\u2030-\u205e]*")


def byte_characters() -> str:
    """The characters that stand for bytes 0 to 255: printable ones themselves, the others from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class Remembered(dict):
    """Results of ``make`` by argument, each computed once."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins anything across a space that a word follows, so
    a text is the sum of its space-led words. The pieces of a new word go straight to the
    tokenizer's BPE model. Words in other scripts, and texts with other runs of white space or
    with added tokens, take the whole way through the tokenizer, as do all texts if it isn't of this kind.
    """

    MOST_WORDS = 1_000_000

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4")
        parts = json.loads(tokenizer)
        cutter = parts["pre_tokenizer"] or {}
        self.by_word = (parts["model"]["type"] == "BPE" and not parts["normalizer"] and cutter.get("type") == "ByteLevel"
                        and cutter.get("use_regex", True) and not cutter["add_prefix_space"])
        self.added = [token["content"] for token in parts["added_tokens"]]
        self.odd_space = re.compile(r" (?:\s|\Z)")
        self.characters = byte_characters()
        self.words, self.pieces = Remembered(self.word), Remembered(self.piece)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def piece(self, piece: str) -> bytes:
        written, _ = charmap_decode(piece.encode(), "strict", self.characters)
        return array(self.kind.char, [token.id for token in self.model.tokenize(written)]).tobytes()

    def word(self, word: str, space: str = " ") -> bytes:
        if not word.isascii() and not SETTLED.fullmatch(word):
            return self.whole(space + word)
        if word.isalpha():
            return self.pieces[space + word]
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(space + word)))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) + len(self.pieces) > self.MOST_WORDS:
            self.words.clear()
            self.pieces.clear()
        return [self.whole(text) if not self.by_word or self.odd_space.search(text) or any(token in text for token in self.added)
                else self.joined(text.split(" ")) for text in texts]

    def joined(self, words: list[str]) -> bytes:
        return b"".join([self.word(words[0], ""), *map(self.words.__getitem__, words[1:])])


def write_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode the texts of ``docs`` in ascending order of ``doc_id`` and write them to ``folder``.

    ``tokenizer`` is the content of a tokenizer file. ``end_id`` closes each
    document. Returns the stored index; ``part`` numbers the files in order.
    Null texts are empty. Rows that repeat a doc_id stand side by side, ordered by text. Null
    doc_ids come first. Without rows there are no files and the index is empty.
    """
    address = full_address(docs.sparkSession, folder)
    # A Python worker keeps a broadcast value, and so its encoder with the words it has seen.
    model = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def write(batches):
        encoder = model.value.get("encoder") or model.value.setdefault("encoder", Encoder(model.value["tokenizer"]))
        end = np.array([end_id], encoder.kind).tobytes()
        part, out, offset = TaskContext.get().partitionId(), None, 0
        store, place = opened(address)
        name = f"{part:06d}-{uuid.uuid4().hex}.records"
        for batch in batches:
            payloads = [ids + end for start in range(0, len(batch), 1000)
                        for ids in encoder.encode([t or "" for t in batch.column(1).slice(start, 1000).to_pylist()])]
            data, sizes = framed(payloads)
            if out is None:
                store.create_dir(place, recursive=True)
                out = store.open_output_stream(f"{place}/{name}")
            out.write(data)
            at = offset + np.cumsum(sizes) - sizes
            offset += len(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(batch), pa.int32()), pa.array([name] * len(batch), pa.string()),
                 pa.array(at), pa.array(sizes - 16)], ["doc_id", "part", "file", "offset", "length"])
        if out is not None:
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """Read the records that ``index`` lists, check them and describe each document.

    Returns ``doc_id``, ``start`` (ids in all records before it), ``n_tokens`` and ``ids_crc32`` (of the ids as four
    bytes each). A record whose length or checksums don't match fails the job.
    """
    per_file = index.groupBy("part").agg(F.sum(F.col("length") / id_bytes).cast("long").alias("ids"), F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_file.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    rows = attach(index, bases, "part", "inner").select("doc_id", "part", "file", "offset", "length", "base")
    n_files = max(1, per_file.count())
    address = full_address(index.sparkSession, folder)

    def read(batches):
        store, place = opened(address)
        name, source, ids_before = None, None, 0
        for batch in batches:
            out = []
            for doc_id, _, file, offset, length, base in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    name, ids_before, position = file, base, 0
                    source = store.open_input_stream(f"{place}/{file}", buffer_size=1 << 20)
                if offset != position:
                    raise ValueError(f"{file}: a record starts at {position}, not at {offset}")
                record = source.read(length + 16)
                position = offset + len(record)
                ids = np.frombuffer(record[12:-4], f"<u{id_bytes}")
                out.append((doc_id, ids_before, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), record))
                ids_before += len(ids)
            check([row[4] for row in out])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*(row[:4] for row in out))] if out else
                                             [pa.array([], pa.int64())] * 4, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (rows.repartition(n_files, "part").sortWithinPartitions("part", "offset")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def fetch_records(chosen: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """The token ids (``doc_id``, ``ids``) of the documents in ``chosen``, any rows of the index in any order.

    Each task jumps to its records by their offsets, so the cost follows the number of
    chosen documents, not the size of the files. Rows that ``chosen`` repeats are returned as often.
    """
    address = full_address(chosen.sparkSession, folder)

    def fetch(batches):
        store, place = opened(address)
        name, source = None, None
        for batch in batches:
            records = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    name, source = file, store.open_input_file(f"{place}/{file}")
                source.seek(offset)
                records.append(source.read(length + 16))
            check(records)
            ids = [np.frombuffer(record[12:-4], f"<u{id_bytes}").astype(np.int64) for record in records]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int64()))], ["doc_id", "ids"])

    spread = chosen.select("doc_id", "file", "offset", "length").repartition(F.col("file"), F.floor(F.col("offset") / (64 << 20)))
    return spread.sortWithinPartitions("file", "offset").mapInArrow(fetch, "doc_id long, ids array<long>")


def check(records: list[bytes]) -> None:
    if framed([record[12:-4] for record in records])[0] != b"".join(records):
        raise ValueError("a record's length or checksum is wrong")


def tokenize_to_records(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Write all documents as records in a new folder on shared storage and read them back."""
    folder = work_folder(docs.sparkSession, "records")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    index = write_records(docs, tokenizer, folder, end_id)
    return read_records(index, folder, Encoder(tokenizer).kind.itemsize)
