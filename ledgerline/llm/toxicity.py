"""Score toxicity after undoing disguised spelling.

A disguised word is read as a noisy channel's output: look-alike symbols for
letters, letters set apart, letters repeated.  Every such place becomes a
lattice of the letters it may stand for, and Viterbi decoding under a character
language model of the whole corpus picks the likeliest spelling.  Where doubled
letters, a last symbol or a row of single letters can be meant either way, each
way is decoded.  The restored words join the text's own, and a logistic regression over words and word
beginnings, learned from labelled documents, scores the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import byte_slices, corpus_table, fold, labelled_sample, utf8
from ledgerline.llm.words import LOWER, byte_class, mixed, split_words
from ledgerline.sources.store import cut_lineage

FOLDS = 3
HELD_OUT_FOLD = 1
THRESHOLD = 0.7
# Labelled documents per label, and words and word beginnings, that the score is learned from.
SAMPLE_DOCUMENTS = 4_000
FEATURES = 600
PENALTY = 1e-6
SCAN_BYTES = 1 << 20

# Letters that a symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Language model: a-z are 1 to 26, other letters 27, anything else 0; four characters in a row.
CODES, ORDER = 28, 4
LETTERS = byte_class([(0x61, 0x7A), (0x80, 0xFF)])
_CODE = np.where(LETTERS, 27, 0).astype(np.int32)
_CODE[0x61:0x7B] = range(1, 27)
_DIGITS = byte_class([(0x30, 0x39)])
_SYMBOLS = byte_class([(ord(c), ord(c)) for c in LOOKALIKES])
_TOKEN = LETTERS | _SYMBOLS | _DIGITS
_TWICE, _ALL_TWICE = re.compile(rb"(.)\1"), re.compile(rb"(?:(.)\1)+")
_APART = re.compile(rb"(?<![a-z0-9])[a-z0-9@$!|](?:([ ._*-])[a-z0-9@$!|](?![a-z0-9])){2,}")
# Beginnings of a word that count as features besides the word itself, in bytes.
BEGINNINGS = (4, 5, 6)
# Tokens whose readings are kept for the next time they occur, and the longest of them.
KEPT_READINGS, KEPT_BYTES = 1 << 17, 64
# Letters after which the likeliest spelling so far is settled even if others are still open.
SETTLED_LETTERS = 4096


def character_counts(documents: DataFrame) -> DataFrame:
    """``(gram, count)`` of all runs of four characters in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODES ** ORDER, np.int64)
        for batch in batches:
            for part in byte_slices(batch.column(0)):
                code = _CODE[LOWER[np.frombuffer(b" ".join(part.to_pylist()), np.uint8)]]
                if len(code) >= ORDER:
                    gram = code[:-3] * CODES ** 3 + code[1:-2] * CODES ** 2 + code[2:-1] * CODES + code[3:]
                    total += np.bincount(gram, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "count"])

    return documents.select(utf8("text").alias("text")).mapInArrow(count, "gram bigint, count bigint").groupBy(
        "gram").agg(F.sum("count").alias("count"))


def character_model(documents: DataFrame) -> np.ndarray:
    """Log probability of a character after three others, smoothed by shorter contexts."""
    counts = np.zeros(CODES ** ORDER)
    grams = character_counts(documents).toPandas()  # at most CODES ** ORDER rows
    counts[grams["gram"].to_numpy(np.int64)] = grams["count"].to_numpy(np.float64)
    counts = counts.reshape((CODES,) * ORDER)
    chance = np.full(CODES, 1 / CODES)
    for order in range(1, ORDER + 1):
        seen = counts.sum(axis=tuple(range(ORDER - order)))
        chance = (seen + 5 * chance) / (seen.sum(-1, keepdims=True) + 5)
    return np.log(chance).astype(np.float32)


def _letter_code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0


def restore(token: bytes, model: np.ndarray, doubled: bool = False, apart: bool = False) -> bytes:
    """The likeliest plain spelling of one lower-case token without separators.

    With ``doubled`` a letter written twice may stand for one; with ``apart`` a
    new word may begin at every letter.
    """
    settled: list[str] = []
    paths, steps = {(0, 0, 0): (0.0, "")}, 0
    for run in re.finditer(r"(.)\1*", token.decode("utf-8", "replace")):
        letters = LOOKALIKES.get(run[1], run[1])
        copies = (1, 2) if len(run[0]) > 2 - doubled else (len(run[0]),)
        options = tuple(x * n for x in letters for n in copies)
        if apart and steps:
            options += tuple(" " + x for x in options)
        steps += 1
        if len(paths) == 1 or steps % SETTLED_LETTERS == 0:
            # With a single open context, all spellings still possible begin alike.
            context, (_, text) = max(paths.items(), key=lambda path: path[1])
            settled.append(text)
            paths = {context: (0.0, "")}
            if len(options) == 1:
                settled.append(options[0])
                codes = [*context, *map(_letter_code, options[0])]
                paths = {tuple(codes[-3:]): (0.0, "")}
                continue
        reached: dict[tuple, tuple[float, str]] = {}
        for context, (score, text) in paths.items():
            for option in options:
                at, total = context, score
                for letter in option:
                    code = _letter_code(letter)
                    total += model.item(*at, code)
                    at = (*at[1:], code)
                if at not in reached or (total, text + option) > reached[at]:
                    reached[at] = (total, text + option)
        paths = reached
    settled.append(max((score + model.item(*at, 0), text) for at, (score, text) in paths.items())[1])
    return "".join(settled).encode()


def readings(token: bytes, model: np.ndarray, apart: bool = False) -> list[bytes]:
    """All distinct restored spellings of one token, without the token itself unless its letters stood apart."""
    found = []
    for form in {token, token.rstrip(b"!|+$@")} - {b""}:
        found.append(restore(form, model))
        if _TWICE.search(form):
            found.append(restore(form, model, doubled=True))
            if _ALL_TWICE.fullmatch(form):
                found.append(restore(form[::2], model))
    if apart:
        found.append(restore(token, model, apart=True))
    return sorted({*found} - (set() if apart else {token}))


def disguised_words(text: bytes, model: np.ndarray, known: dict[bytes, list[bytes]] | None = None) -> list[bytes]:
    """Restored spellings of all places in a lower-case text that look disguised.

    ``known`` keeps the readings of tokens from one text to the next.
    """
    data, known = np.frombuffer(text, np.uint8), {} if known is None else known
    if len(data) < 2:
        return []
    plain, symbol = LETTERS[data], _SYMBOLS[data]
    place = symbol[:-1] & plain[1:] | plain[:-1] & (symbol | _DIGITS[data])[1:] | plain[1:] & (data[1:] == data[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _TOKEN[data], [False]]).astype(np.int8)))
    found = []
    for i in np.unique(np.searchsorted(edges[::2], np.flatnonzero(place), "right") - 1).tolist():
        token = text[edges[2 * i]:edges[2 * i + 1]]
        if token in known:
            found += known[token]
            continue
        read = readings(token, model)
        found += read
        if len(token) <= KEPT_BYTES:
            if len(known) >= KEPT_READINGS:
                known.clear()
            known[token] = read
    single = np.zeros(len(data) + 2, bool)
    single[1:-1] = plain | symbol
    alone = single[1:-1] & ~single[:-2] & ~single[2:]
    if (alone[:-4] & alone[2:-2] & alone[4:]).any():
        for m in _APART.finditer(text):
            found += readings(m[0].replace(m[1], b""), model, apart=True)
    return found


def text_features(
    texts: pa.Array, model: np.ndarray, known: dict[bytes, list[bytes]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and feature hash: every word and word beginning, as written and restored."""
    data, owners = texts.to_pylist(), [np.arange(len(texts))]
    restored = [disguised_words(t.lower(), model, known) for t in data]
    owners.append(np.repeat(np.arange(len(texts)), [len(r) for r in restored]))
    out = []
    for part, owner in zip((texts, pa.array([w for r in restored for w in r], pa.binary())), owners):
        words = split_words(part, LETTERS)
        of = owner[words.text_of(np.arange(len(words.starts)))] if len(owner) else owner
        out.append((of, words.hashes))
        for size in BEGINNINGS:
            longer = words.starts + size < words.ends
            starts = words.starts[longer]
            out.append((of[longer], mixed(words.stretch(starts, starts + size))))
    return np.concatenate([o for o, _ in out]), np.concatenate([h for _, h in out]).view(np.int64)


def _distinct(owner: np.ndarray, feature: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((feature, owner))
    owner, feature = owner[order], feature[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (feature[1:] != feature[:-1])][:len(owner)]
    return np.bincount(owner[new], minlength=texts), feature[new]


@dataclass
class ToxicityModel:
    characters: np.ndarray
    features: np.ndarray  # sorted
    weights: np.ndarray
    intercept: float
    readings: dict[bytes, list[bytes]] = field(default_factory=dict)

    def score(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.intercept)
        if len(self.features):
            owner, feature = text_features(texts, self.characters, self.readings)
            known = np.zeros(1 << 16, bool)
            known[self.features & 0xFFFF] = True
            maybe = known[feature & 0xFFFF]
            owner, feature = owner[maybe], feature[maybe]
            at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
            hit = self.features[at] == feature
            pairs = np.unique(np.stack([owner[hit], at[hit]], 1), axis=0)
            total += np.bincount(pairs[:, 0], self.weights[pairs[:, 1]], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def telling_features(features: DataFrame, documents_of: dict[int, int], limit: int = FEATURES) -> list[int]:
    """The features whose share of toxic documents exceeds their share of others most.

    ``features`` holds a label and each document's distinct features.
    """
    counts = features.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    gain = F.col("toxic") / documents_of[1] - 4 * F.col("other") / documents_of[0]
    rows = counts.where((F.col("toxic") >= 3) & (gain > 0)).orderBy(F.desc(gain), "feature").limit(limit)
    return sorted(r.feature for r in rows.collect())


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from at most ``SAMPLE_DOCUMENTS`` labelled documents per label, outside the held-out fold.

    The character model counts all documents.  With a single label, or none,
    every text scores close to that label, or 0.5.
    """
    model = character_model(documents)
    sample = labelled_sample(labels.where(fold("doc_id", FOLDS) != HELD_OUT_FOLD), "toxic", SAMPLE_DOCUMENTS)

    @F.arrow_udf("array<bigint>")
    def features(texts: pa.Array) -> pa.Array:
        sizes, values, known = [], [], {}
        for part in byte_slices(texts, SCAN_BYTES):
            size, value = _distinct(*text_features(part, model, known), len(part))
            sizes.append(size)
            values.append(value)
        ends = np.cumsum(np.concatenate([[0], *sizes]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *values])))

    rows = cut_lineage(documents.select("doc_id", utf8("text").alias("text")).join(F.broadcast(sample), "doc_id").select(
        F.col("toxic").cast("int").alias("label"),
        F.greatest(F.lit(1.0), F.col("rows_of_label") / SAMPLE_DOCUMENTS).alias("weight"),
        features("text").alias("features")))
    documents_of = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    nothing = np.empty(0, np.int64), np.empty(0)
    if len(documents_of) < 2:
        return ToxicityModel(model, *nothing, {0: -4.0, 1: 4.0}.get(next(iter(documents_of), None), 0.0))
    chosen = telling_features(rows, documents_of)
    if not chosen:
        return ToxicityModel(model, *nothing, float(np.log(documents_of[1] / documents_of[0])))
    place = {feature: i for i, feature in enumerate(chosen)}
    wanted = F.array(*[F.lit(f) for f in chosen])
    vector = F.udf(lambda held: Vectors.sparse(len(place), sorted((place[f], 1.0) for f in held)), VectorUDT())
    fitted = LogisticRegression(weightCol="weight", regParam=PENALTY, standardization=False).fit(
        rows.select("label", "weight", vector(F.array_intersect("features", wanted)).alias("features")))
    return ToxicityModel(model, np.array(chosen), fitted.coefficients.toArray(), fitted.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``toxicity`` to documents, from 0 to 1, for whole texts.

    NULL and blank texts score as texts without words.  An earlier column of
    that name is replaced; all others stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(part) for part in byte_slices(texts, SCAN_BYTES)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return documents.withColumn("toxicity", score.asNondeterministic()(utf8("text")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out from learning."""
    documents = corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, corpus_table(spark, sf_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
