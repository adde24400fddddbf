"""Fingerprints against the exact share of common shingles."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from ledgerline.llm import fingerprints


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(900)]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 8, 40, 300, 1500]))) for _ in range(60)]
    return base + [t[:int(len(t) * rng.random())] + " more" for t in base] + [
        None, "", " \n", "one", "One", "É é 一二", "x " * 20000, "y" * 300000]


def test_likeness_estimates_common_shingles(documents):
    texts = made_up_texts()
    docs = documents(list(enumerate(texts))).withColumn("f", fingerprints.fingerprint("text"))
    rows = docs.select("doc_id", "f").alias("a").join(docs.select(F.col("doc_id").alias("other"), F.col("f").alias("g")),
                                                     F.expr("other = (doc_id + 60) % 128 or other = doc_id"))
    seen = 0
    for doc, _, other, _, near in rows.withColumn("near", fingerprints.likeness("f", "g")).collect():
        a, b = shingles(texts[doc]), shingles(texts[other])
        exact = len(a & b) / len(a | b) if a or b else 1.0
        assert abs(near - exact) < 0.17, (doc, other, near, exact)
        seen += exact > 0
    assert seen > 100


def test_edited_texts_take_the_start_of_the_next(documents):
    texts = dict(zip(random.Random(2).sample(range(-50, 10**6), 128), made_up_texts()))
    order = sorted(texts)
    docs = documents(list(texts.items())).withColumns({"bucket": F.lit(1), "next_text": F.lit("x")})
    out = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs, buckets=7).collect()}
    assert len(out) == len(texts)
    for i, doc in enumerate(order):
        text, following = texts[doc] or "", texts[order[(i + 1) % len(order)]] or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        row = out[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b, c = shingles(text), shingles(edited), shingles(following)
        for near, other in ((row.near_edited, b), (row.near_next, c)):
            assert abs(near - (len(a & other) / len(a | other) if a or other else 1.0)) < 0.17


def test_repeated_and_missing_ids(documents):
    rows = [(1, "a b"), (1, "a b"), (2, "c"), (None, "d e"), (None, None)]
    out = fingerprints.edited_fingerprints(documents(rows), buckets=3)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_chars) for r in out.collect()) == [
        (False, 1, 3), (False, 1, 3), (False, 2, 1), (True, 0, 0), (True, 0, 3)]
    alone = fingerprints.edited_fingerprints(documents([(7, "abcd")])).first()
    assert alone.edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    assert fingerprints.edited_fingerprints(documents([])).count() == 0
