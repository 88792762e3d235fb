"""Blocks of near-duplicate candidates: right on mixed sets, and quick when thousands share boilerplate."""

import time

import numpy as np
import pytest

from tradelens.llm.near_duplicates import Meetings, block_links, near_duplicate_groups


def groups(n, links):
    group = list(range(n))
    for a, b in links:
        old, new = group[a], group[b]
        group = [new if g == old else g for g in group]
    return {frozenset(i for i, g in enumerate(group) if g == name) for name in group}


@pytest.mark.parametrize("few", [1, 3, 32])
def test_blocks_equal_brute_force(monkeypatch, few):
    monkeypatch.setattr(Meetings, "FEW", few)
    rng = np.random.default_rng(few)
    for size in (1, 2, 5, 80, 80, 80, 80):
        boilerplate, pool = (rng.integers(0, 2**64, n, dtype=np.uint64) for n in (rng.integers(1, 30), 60))
        sets = []
        while len(sets) < size:
            own = [rng.choice(boilerplate, rng.integers(0, len(boilerplate) + 1), replace=False), rng.choice(pool, rng.integers(0, 12), replace=False),
                   rng.integers(0, 2**64, rng.integers(1, 6), dtype=np.uint64)]
            sets += [np.unique(np.concatenate(own)), np.unique(np.concatenate(own)[1:] if len(np.concatenate(own)) > 1 else own[2])]
        plain = [set(s.tolist()) for s in sets]
        want = [(i, j) for i, a in enumerate(plain) for j, b in enumerate(plain[:i]) if 100 * len(a & b) >= 75 * len(a | b)]
        assert groups(len(sets), block_links(sets, 64, 75)) == groups(len(sets), want)


def test_short_texts_with_shared_boilerplate_take_seconds(spark):
    boilerplate = " ".join(f"menu{i}" for i in range(24))
    rows = [(i, f"{boilerplate} item{i} costs{i} more{i} now{i}") for i in range(20_000)]
    rows += [(100_000 + i, f"{text} ok") for i, text in rows[:50]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    start = time.time()
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert time.time() - start < 120
    assert found[100_003] == found[3]
    assert len(set(found.values())) == 20_000  # the boilerplate alone makes no near duplicates
