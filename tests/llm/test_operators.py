"""The corpus operators on small made-up tables with odd rows, against brute force where a result is exact."""

import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_good_form, keep_one_copy
from tradelens.llm.components import components
from tradelens.llm.decontamination import find_leaks
from tradelens.llm.languages import identify_languages
from tradelens.llm.mixing import mix_to_targets
from tradelens.llm.near_duplicates import near_duplicate_groups
from tradelens.llm.quality_classifier import classify_quality
from tradelens.llm.quality_rules import apply_quality_rules
from tradelens.llm.records import tokenize_to_records
from tradelens.llm.sharding import assign_shards, ring
from tradelens.llm.toxicity import Lexicon, quotations, score_toxicity
from tradelens.llm.url_filter import Rule, filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, shard string, score double"
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "ung", "ein"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: two invented languages, near copies, symbol junk, insults and odd texts."""
    rng = random.Random(5)
    rows = []
    for i in range(240):
        lang = "aa" if i % 3 else "bb"
        text = sentence(rng, lang, rng.randint(30, 120))
        if i % 10 == 4:
            text = " ".join(w + "%%%" for w in text.split())
        if i % 10 == 7:
            text += " you zorgling brute you zorgling"
        rows.append((i, text, lang))
    for i in range(0, 40, 4):
        rows.append((1000 + i, rows[i][1] + " and more", rows[i][2]))
        rows.append((2000 + i, rows[i][1], rows[i][2]))
    rows += [(3000, None, None), (3001, "", "aa"), (3002, " \n\t ", "aa"), (3003, "12 34", "bb"), (3004, "ka", None),
             (3005, sentence(rng, "aa", 30_000), "aa"), (3006, "ka lo", "aa"), (3007, "ka lo", "aa"), (5, rows[5][1], "aa")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, lang, f"s{i % 2}", "kept?", 0.5) for i, t, lang in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    sets = []
    for _, text, _ in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(found[i:i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min(texts[i][0] for i, x in enumerate(group) if x == g) for g in group}
    want = sorted((texts[i][0], len(sets[i]), low[group[i]], texts[i][0] == low[group[i]]) for i in range(len(sets)))
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == want
    # Small chunks make every block meet in several tasks.
    assert sorted(map(tuple, near_duplicate_groups(docs, chunk_bytes=1000).collect())) == want
    assert near_duplicate_groups(empty).count() == 0


def test_short_texts_are_linked_to_longer_ones_that_contain_them(spark):
    rows, want = [], []
    for n in [*range(55, 63), *[63] * 12]:
        for m in range(64, 85):
            i = len(rows)
            found = [f"w{i}x{k}" for k in range(m + 4)]  # m runs of five words
            rows += [(i, " ".join(found[:n + 4])), (i + 1, " ".join(found))]
            want += [(i, n, i, True), (i + 1, m, i, False) if 100 * n >= 75 * m else (i + 1, m, i + 1, True)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == want


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (102, 101)], "a long, b long")
    found = {r.item: r.root for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_shards_are_even_gapless_and_stable(spark, docs, empty):
    found = assign_shards(docs, 7)
    assert found.columns == ["doc_id", "text", "lang", "source", "score", "shard", "slot"]
    sizes = found.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m")).collect()
    assert len(sizes) == 7 and max(r.n for r in sizes) - min(r.n for r in sizes) <= 1
    assert all(r.n == r.d == r.m + 1 for r in sizes)
    assert assign_shards(empty, 7).count() == 0
    many = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in assign_shards(many, n, slack=0.25).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)


def test_rows_without_overflow_stay_on_their_own_ring_section(spark):
    rows = spark.createDataFrame([(i, i, "x", i) for i in range(3000)] + [(None, i, "y", i) for i in range(500)], "doc_id long, _point long, _runs string, _rank long")
    free = assign_shards(rows, 5, nodes=8, slack=9.0)
    assert free.columns == ["doc_id", "_point", "_runs", "_rank", "shard", "slot"] and free.drop("shard", "slot").exceptAll(rows).isEmpty()
    ends = sorted((r.point, r.shard) for r in ring(spark, 5, 8, 1 << 16).filter("shard IS NOT NULL").collect())
    places = rows.filter("doc_id IS NOT NULL").select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 16)).alias("at")).collect()
    want = {r.doc_id: next((shard for point, shard in ends if point >= r.at), ends[0][1]) for r in places}
    assert {r.doc_id: r.shard for r in free.collect() if r.doc_id is not None} == want
    assert free.filter("doc_id IS NULL").select("shard").distinct().count() > 1


def test_quality_rules_reject_junk_and_keep_the_rest(docs, empty):
    found = {r.doc_id: r for r in apply_quality_rules(docs, least_rows=50).collect()}
    junk = [i for i in range(240) if i % 10 == 4]
    clean = [i for i in range(240) if i % 10 != 4]
    assert not any(found[i].kept for i in junk) and all(found[i].kept for i in clean)
    assert found[3000].base_failed and found[3000].n_words == 0 and not found[3002].kept
    assert apply_quality_rules(empty).count() == 0


def test_quality_classifier_on_held_out_rows(spark, docs, empty):
    known = spark.createDataFrame([(i, int(i % 10 != 4)) for i in range(240) if i % 3] + [(1, None)], "doc_id long, label int")
    found = {r.doc_id: r for r in classify_quality(docs, known).collect()}
    assert all(found[i].predicted == int(i % 10 != 4) for i in range(0, 240, 3))
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == docs.select("doc_id").distinct().count()
    assert classify_quality(empty, known).count() == 0


def test_toxicity_on_held_out_rows(spark, docs, empty):
    known = spark.createDataFrame([(i, int(i % 10 == 7)) for i in range(240) if i % 3], "doc_id long, label int")
    found = {r.doc_id: r for r in score_toxicity(docs, known).collect()}
    assert all(found[i].predicted == int(i % 10 == 7) for i in range(0, 240, 3))
    assert found[3000].predicted == 0 and found[3000].n_terms == 0
    assert score_toxicity(empty, known).count() == 0


def test_lexicon_tolerates_one_edit():
    lexicon = Lexicon(["zorgling", "scum"], ["brut"], 4, frozenset([b"zorgline", b"scam"]))
    assert [lexicon.match(w) for w in (b"zorgling", b"brutes", b"zorglng", b"zorgliing", b"zorglinx", b"zorglin", b"zrglnig", b"korgling",
                                       b"orgling", b"scvm", b"scm", b"zorgline", b"scam", b"sc")] == [1, 1, 2, 2, 2, 2, 0, 2, 2, 2, 2, 0, 0, 0]


def test_quotations_are_found_over_whole_lines():
    def quoted(text):
        raw = text.encode()
        return [raw[a:b].decode() for a, b in quotations(raw)]

    far = "x" * 1000
    assert quoted(f'he said "{far} you {far}" to me') == [f"{far} you {far}"]
    assert quoted('he said "no". you there "yes"') == ["no", "yes"]
    assert quoted('an open " ends with its line\nyou "a" „b“ «c» “d” ‘it’s') == ["a", "b", "c", "d", "it"]


def test_languages_on_held_out_rows(docs, empty):
    found = {r.doc_id: r for r in identify_languages(docs, docs.filter("doc_id % 5 > 0")).collect()}
    assert all(found[i].lang_pred == ("aa" if i % 3 else "bb") for i in range(0, 240, 5))
    assert [found[i].lang_pred for i in (3000, 3001, 3002, 3003)] == ["und"] * 4
    assert {r.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}


def test_leaks_are_found_in_long_texts_and_nowhere_else(spark, docs, texts, empty):
    rng = random.Random(9)
    items = [(k, sentence(rng, "aa", 25)) for k in range(30)] + [(50, None), (51, " ")]
    planted = [(5000 + k, f"{texts[k][1]}\n{items[k][1].upper() if k % 2 else items[k][1]} {texts[k + 1][1]}") for k in range(10)]
    both = docs.select("doc_id", "text").unionByName(spark.createDataFrame(planted, "doc_id long, text string"))
    table = spark.createDataFrame(items, "item_id long, text string")
    want = {(5000 + k, k) for k in range(10)}
    assert {(r.doc_id, r.item_id) for r in find_leaks(both, table).collect()} == want
    assert {(r.doc_id, r.item_id) for r in find_leaks(both, table, items_at_once=7).collect()} == want
    assert find_leaks(empty, table).count() == 0 and find_leaks(docs, table.limit(0)).count() == 0


def test_long_items_are_found_wherever_they_start(spark):
    rng = random.Random(3)
    items = [(k, sentence(rng, "aa", n)) for k, n in enumerate([25, 64, 65, 130, 500, 2000])]
    rows = [(100 * k + before, f"{sentence(rng, 'bb', before)} {text} {sentence(rng, 'bb', 300)}") for k, text in items for before in (1, 31, 90)]
    rows += [(900, sentence(rng, "bb", 3000)), (901, " ".join(items[4][1].split()[:150]))]
    found = find_leaks(*(spark.createDataFrame(x, "doc_id long, text string").withColumnRenamed("doc_id", name)
                         for x, name in ((rows, "doc_id"), (items, "item_id")))).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(100 * k + before, k) for k, _ in items for before in (1, 31, 90)]
    assert all(r.score > 0.999 and r.question_overlap == r.answer_overlap == 1 for r in found)


def test_rates_meet_the_targets(docs, empty):
    known = docs.select("text", F.col("lang").alias("domain"))
    found = mix_to_targets(docs, known, {"aa": 0.5, "bb": 0.5})
    used = {r.domain: r.n for r in found.groupBy("domain").agg(F.sum(F.col("n_tokens") * F.col("rate")).alias("n")).collect()}
    assert abs(used["aa"] / sum(used.values()) - 0.5) < 0.02
    assert found.filter("rate < 0 OR copies < floor(rate) OR copies > ceil(rate)").count() == 0
    assert mix_to_targets(empty, known, {"aa": 0.5, "bb": 0.5}).count() == 0


def test_token_records_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted((i, t or "") for i, t, _ in texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
        start += len(ids)
    assert sorted(map(tuple, tokenize_to_records(docs, path).collect())) == want
    assert tokenize_to_records(empty, path).count() == 0


def test_urls(spark):
    rules = [Rule("block", "bad.org", "/"), Rule("allow", "bad.org", "/good/")]
    urls = ["http://BAD.org/x?y", "https://a.bad.org/good/1#z", "http://notbad.org/x", None, "nothing", "http://shop.com/spam/1", "http://bad.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://s{i}.com/{'spam' if i % 2 else 'news'}/{i}", "block" if i % 2 else "allow") for i in range(40)],
                                     "url string, verdict string")
    found = [tuple(r)[1:5] for r in filter_urls(pages, rules, labelled).orderBy("page_id").collect()]
    assert found[:2] == [("bad.org", "/x", "bad.org/", "block"), ("a.bad.org", "/good/1", "bad.org/good/", "allow")]
    assert found[2][2] is None and found[3][:3] == found[4][:3] == ("", "", None)
    assert found[5] == ("shop.com", "/spam/1", None, "block") and found[6][:3] == ("bad.org", "", None)
    assert {r.verdict for r in filter_urls(pages.filter("page_id > 1"), [], labelled.limit(0)).collect()} == {"allow"}


def test_stages_judge_texts_without_an_id_of_their_own(spark):
    rng = random.Random(4)
    good = [sentence(rng, "aa", 60) for _ in range(4)]
    rows = [(1, good[0]), (1, "too short"), (None, good[1]), (None, "short too"), (2, good[2]), (None, good[2] + " ka"), (3, good[3]),
            (3, good[0]), (None, good[1])]
    docs = spark.createDataFrame([(i, text, "aa", "s") for i, text in rows], "doc_id long, text string, lang string, source string")
    formed = keep_good_form(spark, docs, "")
    assert formed.columns == docs.columns
    assert sorted(map(str, formed.select("doc_id", "text").collect())) == sorted(
        str(r) for r in docs.select("doc_id", "text").collect() if "short" not in r.text)
    found = [(r.doc_id, r.text) for r in keep_one_copy(spark, formed, "").collect()]
    assert sorted(text for _, text in found) == sorted(good)
    assert {(None, good[1]), (2, good[2]), (3, good[3])} < set(found)
