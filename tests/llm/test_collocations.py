"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

from pyspark.sql import functions as F

from ledgerline.llm import collocations


def plain(rows, longest, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, longest + 1)
                                for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p in kept for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p] >= f[p[i:j]]}
        scored = []
        for p, a in kept.items():
            if p not in inside:
                score, k = min((floor(Fraction(1000 * a * sizes[lang], f[p[:k]] * f[p[k:]])), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    words = ["Der", "der", "é", "naïve", "一二", "x", "on", "off", "New", "york", "city", "a-b", "'s", "10"]
    parts = ["new york city", "New\tYork", "on  off on off on", "der der der"]
    rows = []
    for i in range(160):
        text = "".join(rng.choice(rng.choice((words, parts))) + rng.choice([" ", " ", " ", "\t", ". ", ",", "\n"])
                       for _ in range(rng.randint(0, 60)))
        rows.append((i, text, rng.choice(["en", "de", None, "und", "a\tb"]), "web"))
    return rows + [(900, None, "en", "web"), (901, "", None, None), (902, " ,; \n", "fr", "web"), (903, "x " * 5000, "en", None)]


def test_matches_plain_counts(documents, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(collocations, "COUNTED_BYTES", 3000)
    docs = documents(rows).withColumns({"phrase": F.lit(1), "a": F.lit(2), "n": F.lit("x")})
    for longest, least, top in ((5, 6, 1000), (3, 2, 7)):
        found = collocations.collocations(docs, longest, least, top)
        assert sorted(map(tuple, found.collect())) == plain(rows, longest, least, top)


def test_scores_are_exact_beyond_64_bits(spark):
    # Made-up counts as a very large corpus would give them.
    n, left, right, a = 3 * 10**15, 7 * 10**14 + 1, 5 * 10**14 + 3, 4 * 10**14 + 7
    counts = spark.createDataFrame([("en", "", 0, n), ("en", "b", 1, left), ("en", "c", 1, right), ("en", "b c", 2, a)],
                                   "lang string, phrase string, words int, a bigint")
    row = collocations.cohesion(counts).first()
    assert row.score == 1000 * a * n // (left * right)
    assert (row.l, row.r, row.n) == (left, right, n)


def test_empty_table(documents):
    assert collocations.collocations(documents([])).count() == 0
