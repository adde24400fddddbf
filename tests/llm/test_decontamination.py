"""Benchmark passages against a plain search for every ten-word window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerline.llm import decontamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items):
    words, hit, ids = plain_words(text), set(), set()
    for item, passage in items:
        passage = plain_words(passage)
        size = min(10, len(passage))
        windows = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                ids.add(str(item))
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_hits_equal_plain_search(spark, documents, block_bytes):
    rng = random.Random(6)
    vocabulary = ["the", "a", "Mole", "é", "x1", "two", "übung"]

    def passage(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, passage(rng.choice([0, 1, 4, 8, 9, 10, 11, 25, 40]))) for i in range(40)]
    items += [(100, "a a a a a a a a a a a a a"), (101, None), (3, passage(15))]
    texts = [None, "", " . ", "one", "a " * 40]
    for _ in range(150):
        parts = [passage(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 2)):
            words = (rng.choice(items)[1] or "").split()
            start = rng.randint(0, 3)
            parts += [", ".join(words[start:start + rng.randint(5, 40)]).upper(), passage(rng.randint(0, 5))]
        texts.append("-".join(parts))
    hits = decontamination.benchmark_hits(
        documents(list(enumerate(texts))), spark.createDataFrame(items, "item_id bigint, text string"), block_bytes)
    rows = hits.collect()
    assert len(rows) == len(texts)
    for r in rows:
        h = r.benchmark_hits
        assert (h.n_words, sum(s.end - s.start for s in h.spans), sorted(h["items"])) == plain_hits(r.text, items)


def test_long_repetitive_texts_meet_repetitive_items(documents, spark):
    items = spark.createDataFrame([(1, "a " * 60), (2, "b a " * 30), (3, "c " * 9)], "item_id bigint, text string")
    texts = ["a " * 500_000, "a b " * 100_000 + "x", "c " * 8, "x " + "c " * 200_000]
    rows = decontamination.benchmark_hits(documents(list(enumerate(texts))), items).orderBy("doc_id").collect()
    assert [([tuple(s) for s in r.benchmark_hits.spans], r.benchmark_hits["items"]) for r in rows] == [
        ([(0, 500_000)], ["1"]), ([(0, 200_000)], ["2"]), ([], []), ([(1, 200_001)], ["3"])]


def test_empty_tables_and_clashing_columns(spark, documents):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    some = spark.createDataFrame([(1, "one two")], "item_id bigint, text string")
    table = documents([(1, "one two"), (1, "one two"), (None, None)]).selectExpr("*", "7 as item", "'x' as benchmark_hits")
    rows = decontamination.benchmark_hits(table, nothing).collect()
    assert [(r.benchmark_hits.spans, r.item) for r in rows] == [([], 7)] * 3
    assert decontamination.benchmark_hits(table.limit(0), some).count() == 0
    assert sorted(r.benchmark_hits["items"] for r in decontamination.benchmark_hits(table, some).collect()) == [[], ["1"], ["1"]]


def test_query_columns(spark, documents, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    documents([(1, "x " + passage + " y"), (2, "clean"), (3, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(12, passage), (3, passage)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in decontamination.contaminated_documents(spark, str(tmp_path)).collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1].n_items, rows[1].contaminated) == (13, 11, 2, True)
    assert rows[1].items_sha256 == hashlib.sha256(b"12,3").hexdigest()
    assert (rows[3].n_words, rows[2].n_hit, rows[2].contaminated) == (0, 0, False)
