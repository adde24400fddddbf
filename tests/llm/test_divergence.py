"""Source divergence against plain counts with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import divergence


def plain(rows, least, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for (lang, source), counts in uses.items():
        kept = {t for t, n in docs[lang].items() if n >= least}

        def shares(uses_of):
            total = sum(uses_of[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (uses_of[t] + 2) // total for t in kept}

        p, whole = shares(counts), shares(sum((c for (name, _), c in uses.items() if name == lang), Counter()))
        pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other) for (name, other), c in uses.items()
                 if name == lang and other != source for q in [shares(c)]]
        terms = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t) for t in kept if counts[t] and p[t] > whole[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda r: (r[0], r[1].encode()))[:top])):
            out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def test_matches_plain_counts(documents, monkeypatch):
    # Made-up texts with words that agree in their first 8, 16 or 24 bytes.
    rng = random.Random(4)
    stem = "abcdefgh" * 3
    words = [stem[:n] for n in (1, 7, 8, 9, 15, 16, 17, 23, 24)] + [stem + "é", stem + "è", "Éa", "éa", "ЖЖ", "Ab", "ab"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40))) + rng.choice("0_ .\n"), rng.choice(["en", "de", None, ""]),
             rng.choice(["a", "b", "c", None, ""])) for i in range(150)]
    rows += [(500, None, "en", "a"), (501, "12 34", "fr", "x"), (502, "", "fr", "y"), (503, "ab" * 9000, "en", "b")] + rows[:20]
    monkeypatch.setattr(divergence, "SHARD_BYTES", 2000)
    docs = documents(rows).withColumns({"term": F.lit(1), "value": F.lit(2), "count": F.lit("x")})
    for least, top in ((10, 3), (1, 100)):
        assert sorted(map(tuple, divergence.source_divergence(docs, least, top).collect())) == plain(rows, least, top)


def test_shares_are_exact_for_very_large_counts():
    count = np.array([3 * 10**14 + 11, 2, 7 * 10**15])
    total = 7 * 10**15
    assert divergence.share(count, total).tolist() == [1 + 10**9 * int(c) // total for c in count]


def test_empty_table(documents):
    assert divergence.source_divergence(documents([])).count() == 0
