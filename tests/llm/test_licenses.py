"""Licence matches on made-up documents, and alignment against a plain longest common subsequence."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import licenses


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


def test_a_chain_goes_on_behind_any_number_of_other_matches():
    # Between the fifth and the sixth matching place stand 900 matches of the template's last words.
    at = np.array([0, 1, 2, 3, 4, *range(10, 910), 915, 916, 917])
    position = np.array([0, 1, 2, 3, 4, *[990] * 900, 5, 6, 7])
    longest = licenses.chains(at, position, 1000)[0]
    assert longest == [0, 1, 2, 3, 4, 905, 906, 907]


def test_alignment_counts_common_words_in_order():
    rng = random.Random(1)
    for _ in range(200):
        template = [rng.randint(1, 9) for _ in range(rng.randint(1, 12))]
        document = [rng.randint(1, 9) for _ in range(rng.randint(1, 12))]
        matched, first, last = licenses.align(np.array(template, np.uint64), np.array(document, np.uint64), 0, band=12)
        assert matched == plain_common(template, document)
        assert not matched or matched <= last - first + 1


def test_changed_texts_are_found_with_their_spans(documents):
    templates = licenses.read_templates()
    mit = templates["MIT"]
    changed = mit.replace("free of charge", "without any charge").replace("sublicense, ", "").upper()
    rows = [(1, f"é some words\n{mit}\nmore words"), (2, f"// {changed}"), (3, mit[:300]), (4, None), (5, ""),
            (6, "permission to read this software is not granted"), (7, "Licensed under CC BY-NC 4.0. " * 3)]
    out = {r.doc_id: r for r in licenses.find_licenses(
        documents(rows).withColumn("licenses", F.lit(1)), templates).collect()}
    found = out[1].licenses[0]
    assert (found.license, found.coverage) == ("MIT", 1.0)
    assert out[1].text[found.start:found.end] == mit.rstrip(".")
    assert [m.license for m in out[2].licenses] == ["MIT"] and 0.9 < out[2].licenses[0].coverage < 1
    assert [len(out[i].licenses) for i in (3, 4, 5, 6)] == [0] * 4
    assert {m.license for m in out[7].licenses} == {"CC-BY-NC-4.0-notice"}
    assert licenses.find_licenses(documents([]), templates).count() == 0


def test_repeated_notices_are_counted(documents):
    notice = "Licensed under CC BY-NC 4.0."
    rows = [(n, " ".join([notice] * n)) for n in (1, 2, 3, 40)]
    for r in licenses.find_licenses(documents(rows), licenses.read_templates()).collect():
        assert [r.text[m.start:m.end] for m in r.licenses] == [notice[:-1]] * r.doc_id


def test_long_insertions_do_not_end_a_match(documents):
    templates = licenses.read_templates()
    two = {"BSD-2-Clause": templates["BSD-2-Clause"]}
    frame = documents([(1, templates["BSD-3-Clause"])])
    assert [(m.license, m.coverage) for m in licenses.find_licenses(frame, two).first().licenses] == [("BSD-2-Clause", 1.0)]
    assert [m.license for m in licenses.find_licenses(frame, templates).first().licenses] == ["BSD-3-Clause"]


def test_every_template_finds_itself(documents):
    templates = licenses.read_templates()
    assert {"BSD-3-Clause", "MPL-2.0", "LGPL-3.0", "AGPL-3.0-header", "CC0-1.0", "Unlicense"} <= {*templates}
    names = list(templates)
    for r in licenses.find_licenses(documents(list(enumerate(templates.values()))), templates).collect():
        assert (names[r.doc_id], 1.0) in [(m.license, m.coverage) for m in r.licenses]
