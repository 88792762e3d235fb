"""Word, line and checksum helpers and the text counts against plain re-implementations."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tradelens.llm.near_duplicates import shingle_sets
from tradelens.llm.records import Encoder, framed, masked_checksums
from tradelens.llm.statistics import count_texts
from tradelens.llm.text import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(st.one_of(st.none(), st.text("ab#é \n\t\u00a0", max_size=60)), max_size=12)


def plain_counts(text):
    text = text or ""
    found = WORD.findall(text)
    runs = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
    covered = {k for i in range(len(found) - 4) if runs[tuple(found[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_counts(texts):
    got = count_texts(pa.array(texts, pa.string()))[:, :5]
    assert got.tolist() == [plain_counts(t) for t in texts]


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_shingle_sets_are_equal_exactly_when_the_word_runs_are(texts):
    plain = []
    for text in texts:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        plain.append(frozenset(tuple(found[i:i + 5]) for i in range(len(found) - 4)) or frozenset([tuple(found)] if found else []))
    got = [frozenset(s.tolist()) for s in shingle_sets(pa.array(texts, pa.string()), 5)]
    assert [len(s) for s in got] == [len(s) for s in plain]
    for i in range(len(texts)):
        for j in range(i):
            assert len(got[i] & got[j]) == len(plain[i] & plain[j])


def test_blocks_never_cut_a_text():
    texts = pa.array(["a" * 50, None, "", "b" * 5, "c" * 200])
    found = list(blocks(texts, most=60))
    assert sum(len(b.offsets) - 1 for b in found) == 5
    assert b"".join(b.data.tobytes() for b in found) == b"a" * 50 + b"b" * 5 + b"c" * 200


def test_checksums_and_frames():
    data = np.frombuffer(b"123456789", np.uint8)
    masked = int(masked_checksums(data, np.array([0]), np.array([9]))[0])
    rotated = (masked - 0xA282EAD8) % 2**32
    assert ((rotated >> 17) | (rotated << 15)) % 2**32 == 0xE3069283  # the published check value of CRC-32C
    raw, sizes = framed([b"", b"abc"])
    assert sizes.tolist() == [16, 19] and raw[16:24] == (3).to_bytes(8, "little") and raw[28:31] == b"abc"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 5, 1023, 1024, 1025, 2048, 5003]), max_size=6))
def test_checksums_of_long_spans(sizes):
    def plain(span):
        crc = 0xFFFFFFFF
        for byte in span:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
        crc ^= 0xFFFFFFFF
        return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32

    data = np.random.default_rng(len(sizes)).integers(0, 256, sum(sizes), dtype=np.uint8)
    starts = np.cumsum([0, *sizes])[:-1]
    got = masked_checksums(data, starts, np.array(sizes, np.int64)).tolist()
    assert got == [plain(data[a:a + n].tolist()) for a, n in zip(starts, sizes)]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param), encoding="utf-8") as file:
        return Encoder(file.read())


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from([
    "the", "The", "'s", "'ll", " ", " ", "\n", "\t", "\x1c", "\x85", " ", " ", "1", "²", "½", ".", "!?", "é", "ß", "Ж", "“", "…",
    "中", "क्षि", "🙂", "꟎", "՘", "<|endoftext|>"]), max_size=12).map("".join), max_size=4))
def test_words_encode_as_whole_texts_do(encoder, texts):
    assert encoder.encode(texts) == [encoder.whole(text) for text in texts]
