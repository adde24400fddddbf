"""SimHash components against brute force over all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, radius):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in prints}


def texts(n=120):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(3, 200))) for _ in range(n // 3)]
    rows = base + [re.sub(r"^\w+", "Changed", t) for t in base] + [t + " end" for t in base]
    return rows + [None, "", " \t\n", "one", "One", "É é É", "x " * 3000, "  a b c d"]


def test_components_match_brute_force(documents):
    rows = list(enumerate(texts()))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = plain_components(prints, 4)
    out = simhash.near_duplicates(documents(rows)).collect()
    assert {r.doc_id: r.fingerprint for r in out} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in out} == expected
    assert len(set(expected.values())) < len(expected)


@pytest.mark.parametrize("radius", [1, 4])
def test_every_near_pair_meets_in_some_table(radius):
    rng = random.Random(1)
    for level in (0, 1, 2):
        masks = simhash.covering_masks(radius, level)
        for _ in range(300):
            flipped = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(flipped & m == 0 for m in masks)


def test_large_buckets_are_dealt_out_without_losing_links(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(62)
    prints = {centre} | {centre ^ sum(1 << b for b in rng.sample(range(62), rng.randint(1, 7))) for _ in range(400)}
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    ids = {i: p for i, p in enumerate(sorted(prints))}
    expected = plain_components(ids, 4)
    for bucket_rows in (40, 20_000):
        edges = simhash.fingerprint_links(frame, 4, bucket_rows)
        parts = {r.node: r.component for r in simhash.connected_components(edges, "a", "b").collect()}
        assert {i: parts.get(p, p) for i, p in ids.items()} == {i: ids[e] for i, e in expected.items()}


def test_odd_tables(documents):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "other words are here now")]
    frame = documents(rows).withColumn("fingerprint", F.lit("clash")).withColumn("component_id", F.lit(0))
    out = sorted(simhash.near_duplicates(frame).collect(), key=str)
    assert [(r.doc_id, r.component_id) for r in out].count((1, 1)) == 2
    assert (None, 1) in [(r.doc_id, r.component_id) for r in out]
    assert simhash.near_duplicates(documents([])).count() == 0
