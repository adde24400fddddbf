"""Find licence texts and notices in documents.

Templates are cut into words and winnowed into fingerprints, which form an
inverted index.  The fingerprints that a document shares with a template are
chained in the order of both, over inserted passages up to the template's
length.  Between and around them the words are aligned, so that changed, added
and missing words are tolerated, and the share of template words found in order
is the template's coverage.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import byte_slices, corpus_table, utf8
from ledgerline.llm.words import Postings, split_words, winnow

GRAM_WORDS = 3
WINDOW = 2
# Words by which the document may run ahead of or behind the template before and after the shared fingerprints.
BAND = 12
# Template words for each of which a text shares one fingerprint at least; an unchanged text shares one for every two.
WORDS_PER_PRINT = 16
MIN_COVERAGE = 0.8
SCAN_BYTES = 1 << 20
LICENSES = "array<struct<license:string,coverage:double,start:int,end:int>>"
_LICENSES_ARROW = pa.list_(pa.struct([
    ("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))


def read_templates(path: str | Path | None = None) -> dict[str, str]:
    """Templates by name from a text file in which a line ``== name`` starts each template."""
    text = Path(path or Path(__file__).with_name("license_templates.txt")).read_text(encoding="utf-8")
    parts = (part.partition("\n") for part in text.split("== ")[1:])
    return {name.strip(): body.strip() for name, _, body in parts}


def align(template: np.ndarray, document: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """The most template words found in order near ``shift``, and the first and last document word of them.

    Template word ``i`` may meet document words ``i + shift - band`` to
    ``i + shift + band``.
    """
    width = 2 * band + 1
    best = np.zeros((len(template) + 1, width + 1), np.int32)
    padded = np.zeros(len(template) + width, np.uint64)
    low = shift - band
    inside = slice(max(0, low), max(0, min(len(document), low + len(padded))))
    padded[max(0, -low):max(0, -low) + inside.stop - inside.start] = document[inside]
    same = np.lib.stride_tricks.sliding_window_view(padded, width)[:len(template)] == template[:, None]
    for i, row in enumerate(same):
        # Without this template word, the place before it lies one further in the band.
        np.maximum(best[i, :width] + row, best[i, 1:], out=best[i + 1, :width])
        np.maximum.accumulate(best[i + 1, :width], out=best[i + 1, :width])
    i, j = len(template), int(best[-1, :width].argmax())
    matched, first, last = int(best[i, j]), -1, -1
    while i and best[i, j]:
        if j and best[i, j - 1] == best[i, j]:
            j -= 1
        elif j + 1 < width and best[i - 1, j + 1] == best[i, j]:
            i, j = i - 1, j + 1
        else:
            i -= 1
            if same[i, j]:
                first = low + i + j
                last = first if last < 0 else last
    return matched, first, last


def chains(at: np.ndarray, position: np.ndarray, longest_gap: int) -> list[list[int]]:
    """Runs of matches that ascend in the document and the template, longest first; each match is in one run at most.

    ``at`` ascends.  Of several matches to go on from, the one with the least
    inserted or missing between counts most.
    """
    score, before = np.ones(len(at)), np.full(len(at), -1)
    # Matches before these lie too far back for any place of the template.
    reach = np.searchsorted(at, at - longest_gap - int(position.max(initial=0)))
    for j in range(1, len(at)):
        low = int(reach[j])
        if low == j:
            continue
        ahead, further = at[j] - at[low:j], position[j] - position[low:j]
        change = np.abs(ahead - further)
        value = np.where((ahead > 0) & (further > 0) & (change <= longest_gap),
                         score[low:j] - change / (2 * longest_gap), -1)
        if value[i := len(value) - 1 - int(value[::-1].argmax())] > 0:
            score[j], before[j] = value[i] + 1, low + i
    used, found = np.zeros(len(at), bool), []
    for j in np.argsort(-score, kind="stable").tolist():
        run = []
        while j >= 0 and not used[j]:
            used[j] = True
            run.append(j)
            j = int(before[j])
        if run:
            found.append(run[::-1])
    return sorted(found, key=len, reverse=True)


def align_chain(template: np.ndarray, document: np.ndarray, at: list[int], position: list[int]) -> tuple[int, int, int]:
    """Template words found in order along a chain of shared fingerprints, and the first and last document word of them."""
    first, last = at[0], at[-1] + GRAM_WORDS - 1
    # Backwards, so that of equal words the nearest count.
    head = document[max(0, first - position[0] - BAND):first][::-1]
    matched, _, reach = align(template[:position[0]][::-1], head, 0)
    first -= reach + 1
    d, p = at[0], position[0]
    for next_d, next_p in zip([*at[1:], None], [*position[1:], None]):
        if next_d is not None and next_d - d == next_p - p <= GRAM_WORDS:
            matched += next_p - p
        elif next_d is not None:
            # The words of the fingerprint may overlap the next one; only what lies before the next one counts here.
            gap, words = next_p - p, document[d:next_d]
            if len(words) > 2 * (gap + BAND):
                words = np.concatenate([words[:gap + BAND], words[-gap - BAND:]])
            matched += align(template[p:next_p], words, 0, max(gap, len(words)))[0]
        d, p = (d, p) if next_d is None else (next_d, next_p)
    tail = document[d + GRAM_WORDS:d + len(template) - p + BAND]
    more, _, reach = align(template[p + GRAM_WORDS:], tail, 0)
    return matched + GRAM_WORDS + more, first, last + reach + 1


@dataclass
class TemplateIndex:
    names: list[str]
    words: list[np.ndarray]
    postings: Postings

    @classmethod
    def build(cls, templates: dict[str, str]) -> TemplateIndex:
        words = split_words(pa.array([t.encode() for t in templates.values()], pa.binary()))
        at, prints = winnow(words, GRAM_WORDS, WINDOW)
        owner = words.text_of(at)
        return cls(list(templates), np.split(words.hashes, words.first[1:-1]),
                   Postings.build(prints, owner, at - words.first[owner]))

    def find(self, texts: pa.Array, min_coverage: float) -> list[list[dict]]:
        words = split_words(texts)
        hashes, out = words.hashes, [[] for _ in range(len(texts))]
        at, prints = winnow(words, GRAM_WORDS, WINDOW)
        mine, theirs = self.postings.look_up(prints)
        text, template = words.text_of(at[mine]), self.postings.text[theirs]
        places, positions = at[mine] - words.first[text], self.postings.position[theirs]
        order = np.lexsort((positions, places, template, text))
        groups = np.flatnonzero(np.diff(text[order] * len(self.names) + template[order], prepend=-1))
        ends = np.append(groups[1:], len(order))
        enough = (ends - groups) * WORDS_PER_PRINT >= np.array([len(w) for w in self.words])[template[order[groups]]]
        spans: dict[tuple[int, int, int], tuple[int, float, int]] = {}
        for low, high in zip(groups[enough].tolist(), ends[enough].tolist()):
            rows = order[low:high]
            t, k = int(text[rows[0]]), int(template[rows[0]])
            size, document, taken = len(self.words[k]), hashes[words.first[t]:words.first[t + 1]], []
            for run in chains(places[rows], positions[rows], max(BAND, size)):
                if len(run) * WORDS_PER_PRINT < size:
                    break
                chosen = rows[run]
                if any(a <= places[chosen[0]] <= b for a, b in taken):
                    continue
                matched, first, last = align_chain(
                    self.words[k], document, places[chosen].tolist(), positions[chosen].tolist())
                if matched >= min_coverage * size and not any(a <= last and first <= b for a, b in taken):
                    taken.append((first, last))
                    # Of templates that match the very same words, the one that explains most of them counts.
                    spans[t, first, last] = max(spans.get((t, first, last), (0, 0.0, 0)), (matched, matched / size, -k))
        for (t, first, last), (_, coverage, k) in spans.items():
            data, base = texts[t].as_py(), words.first[t]
            start, end = (int(x - words.offsets[t]) for x in (words.starts[base + first], words.ends[base + last]))
            characters = len(data[:start].decode("utf-8", "replace"))
            out[t].append({"license": self.names[-k], "coverage": coverage, "start": characters,
                           "end": characters + len(data[start:end].decode("utf-8", "replace"))})
        return [sorted(found, key=lambda m: (m["start"], m["license"])) for found in out]


def find_licenses(
    documents: DataFrame,
    templates: dict[str, str],
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Adds ``licenses`` to documents: template name, coverage and character span of each match.

    A match covers at least ``min_coverage`` of the template's words.  Whole
    texts are searched, and a template may match several times.  Templates of
    fewer than four words match nothing.  NULL and blank texts have no match; an
    earlier column of that name is replaced, all others stay.
    """
    index = documents.sparkSession.sparkContext.broadcast(TemplateIndex.build(templates))

    @F.arrow_udf(LICENSES)
    def licenses(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in byte_slices(texts, SCAN_BYTES)
                         for row in index.value.find(part, min_coverage)], _LICENSES_ARROW)

    return documents.withColumn("licenses", licenses.asNondeterministic()(utf8("text")))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the licence texts and notices found in it."""
    found = find_licenses(corpus_table(spark, sf_dir, "documents").select("doc_id", "text"), read_templates())
    return found.select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")
