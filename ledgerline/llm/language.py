"""Language identification by cross-parsing entropy.

For every language an automaton of all substrings of labelled text is built.
A new text is parsed against it into phrases, each the longest match that the
labelled text holds.  A text in the same language falls into few long phrases,
one in another language into many short ones; the language that needs fewest
phrases, weighted by the bits that point into its labelled text, wins.

Texts are reduced to lower-case letters and single gaps, and parsed in windows
of fixed length, all windows of a batch in step, so whole texts of any length
take vectorised work and bounded memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import byte_slices, corpus_table, fold, labelled_sample

FOLDS = 5
UNKNOWN = "und"
# Labelled documents per language, and characters read from each, that an automaton learns from.
SAMPLE_DOCUMENTS = 48
SAMPLE_CHARACTERS = 320
# Stretches that those characters come from, spread evenly over the whole document.
STRETCHES = 5
WINDOW = 128
SLICE_BYTES = 2 << 20
# Codes of a gap, a letter that no labelled text has, and filling behind a text; letters come between.
# The most frequent letters have codes below DIGITS; every other letter is written as four codes from DIGITS on.
DIGITS = 46
GAP, OTHER, FILL, CODES = 0, 62, 63, 64
PREDICTION = "struct<lang:string,score:double>"


def alphabet(texts: list[str]) -> np.ndarray:
    """A code for every code point: numbers from ``CODES`` on stand for letters written as four codes."""
    codes = np.full(0x110000, GAP, np.int32)
    codes[[i for i in range(0x110000) if chr(i).isalpha()]] = OTHER
    letters, counts = np.unique(np.array([c for t in texts for c in t.lower() if c.isalpha()]), return_counts=True)
    for code, letter in enumerate(letters[np.argsort(-counts, kind="stable")][:1 << 16], 1):
        code += (CODES - DIGITS) * (code >= DIGITS)
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                codes[ord(form)] = code
    return codes


def encode(texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in one array, runs of gaps made one, and the length of each text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    coded = codes[points]
    kept = coded != GAP
    kept[1:] |= coded[:-1] != GAP
    kept[(ends[:-1])[ends[:-1] < len(coded)]] |= True
    total = np.r_[0, np.cumsum(kept)]
    coded, ends = coded[kept], total[np.r_[0, ends]]
    rare = coded >= CODES
    if rare.any():
        sizes = np.where(rare, 4, 1)
        digits = DIGITS + ((coded[rare] - CODES)[:, None] >> np.array([12, 8, 4, 0]) & 15)
        coded = np.repeat(coded, sizes)
        coded[np.repeat(rare, sizes)] = digits.ravel()
        ends = np.r_[0, np.cumsum(sizes)][ends]
    return coded.astype(np.uint8), np.diff(ends)


def substring_automaton(text: list[int]) -> np.ndarray:
    """A table of next states for all substrings of a coded text.

    Entries hold ``state * 2``, plus 1 where a match cannot go on and a new
    phrase begins.  The automaton has at most two states per character.
    """
    steps, link, length, last = [{}], [-1], [0], 0
    for code in text:
        state = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in steps[at]:
            steps[at][code] = state
            at = link[at]
        if at >= 0:
            target = steps[at][code]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(code) == target:
                    steps[at][code] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    restart = np.array([steps[0].get(code, 0) * 2 + 1 for code in range(CODES)], np.int32)
    table = np.tile(restart, (len(steps), 1))
    for state, edges in enumerate(steps):
        for code, target in edges.items():
            table[state, code] = target * 2
        table[state, FILL] = state * 2
    return table.ravel()


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    tables: list[np.ndarray]
    bits: np.ndarray  # of a pointer into each language's labelled text

    @classmethod
    def fit(cls, texts: dict[str, list[str]]) -> LanguageModel:
        languages = sorted(texts)
        codes = alphabet([t for name in languages for t in texts[name]])
        coded = [encode([" ".join(texts[name])], codes)[0].tolist() for name in languages]
        return cls(languages, codes, [substring_automaton(c) for c in coded],
                   np.array([np.log2(len(c) + 2) for c in coded]))

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text the number of its best language, -1 if none, and how clearly it wins, from 0 to 1."""
        coded, lengths = encode(texts, self.codes)
        windows = -(-lengths // WINDOW)
        first = np.cumsum(windows) - windows
        grid = np.full(int(windows.sum()) * WINDOW, FILL, np.uint8)
        grid[np.arange(len(coded)) + np.repeat(first * WINDOW - np.cumsum(lengths) + lengths, lengths)] = coded
        grid = np.ascontiguousarray(grid.reshape(-1, WINDOW).T)
        owner = np.repeat(np.arange(len(texts)), windows)
        letters = np.bincount(owner, ((grid != GAP) & (grid != FILL)).sum(0), len(texts))
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        cost = np.empty((len(self.languages), len(texts)))
        for row, table, bits in zip(cost, self.tables, self.bits):
            state, phrases = np.zeros(grid.shape[1], np.int32), np.ones(grid.shape[1], np.int32)
            for column in grid:
                step = table[state * CODES + column]
                phrases += step & 1
                state = step >> 1
            row[:] = np.bincount(owner, phrases, len(texts)) * bits
        best = cost.argmin(0)
        if len(cost) > 1:
            least, second = np.partition(cost, 1, 0)[:2]
            score = 1 - least / np.maximum(second, 1e-9)
        else:
            score = np.ones(len(texts))
        return np.where(letters > 0, best, -1), np.where(letters > 0, score, 0.0)


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learns from excerpts of a fixed number of labelled documents per language, outside the held-out fold."""
    sample = labelled_sample(documents.where(fold("doc_id", FOLDS) != 0), "lang", SAMPLE_DOCUMENTS)
    texts: dict[str, list[str]] = {}
    size, length = SAMPLE_CHARACTERS // STRETCHES, F.length("text")
    spread = F.concat_ws(" ", *[F.substring(
        F.col("text"), (F.lit(1) + F.floor((length - size) * i / (STRETCHES - 1))).cast("int"), F.lit(size))
        for i in range(STRETCHES)])
    excerpts = documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "lang")), "doc_id").select(
        "doc_id", "lang", F.when(length <= SAMPLE_CHARACTERS, F.col("text")).when(length > 0, spread).alias("text"))
    for row in sorted(excerpts.where("text is not null").collect()):
        texts.setdefault(row.lang, []).append(row.text)
    return LanguageModel.fit(texts)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``predicted``, a struct of ``lang`` and ``score``, to documents.

    Whole texts are parsed.  A text that is NULL or has no letter gets ``und``
    and score 0, as do all texts if no document was labelled.  Equal costs go to
    the first language by name.  An earlier column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        names, best, scores = shared.value.languages, [], []
        for part in byte_slices(texts, SLICE_BYTES):
            found, score = shared.value.predict(part.to_pylist())
            best += [UNKNOWN if i < 0 else names[i] for i in found]
            scores += score.tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return documents.withColumn("predicted", predict.asNondeterministic()(F.coalesce("text", F.lit(""))))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, and whether its label was held out from learning."""
    documents = corpus_table(spark, sf_dir, "documents")
    return identify_languages(documents.select("doc_id", "text"), fit_languages(documents)).select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"),
        F.col("predicted.lang").alias("lang_pred"), F.col("predicted.score").alias("score"))
