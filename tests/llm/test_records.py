"""Token records read in any order, and by workers without this package."""

import os
import subprocess
import sys
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelens.llm.records import fetch_records, framed, write_records

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_records_are_fetched_in_any_order(spark, scratch):
    folder = os.path.join(scratch, "records", uuid.uuid4().hex)  # no scheme: Spark's own default storage
    texts = {i: None if i % 40 == 0 else f"text {i} " * (i % 7) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    with open(PATH, encoding="utf-8") as file:
        index = write_records(docs, file.read(), folder)
    tokenizer = Tokenizer.from_file(PATH)
    chosen = index.filter("doc_id % 3 = 1").unionByName(index.filter("doc_id = 4")).orderBy(F.xxhash64("doc_id"))
    want = sorted((i, [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]) for i in [*range(1, 300, 3), 4])
    assert sorted((r.doc_id, r.ids) for r in fetch_records(chosen, folder).collect()) == want
    assert fetch_records(index.limit(0), folder).count() == 0
    record_file = os.path.join(folder, index.filter("doc_id = 299").first().file)
    with open(record_file, "r+b") as file:
        file.seek(-6, os.SEEK_END)
        file.write(b"x")
    with pytest.raises(Exception, match="checksum"):
        fetch_records(index.filter("doc_id = 299"), folder).collect()


def test_functions_run_where_the_package_is_missing():
    code = "import pickle, sys; sys.stdout.buffer.write(pickle.load(sys.stdin.buffer)([b'abc', b''])[0])"
    found = subprocess.run([sys.executable, "-I", "-c", code], input=cloudpickle.dumps(framed), capture_output=True, cwd="/")
    assert found.stdout == framed([b"abc", b""])[0], found.stderr.decode()
