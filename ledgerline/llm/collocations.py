"""Phrases whose words occur together more often than their parts suggest, per language.

Counting goes one phrase length at a time.  A phrase can only be frequent if
both phrases one word shorter within it are, so each pass over the texts skips
the places where one of them is not.  What it needs for that is a bitmap of
fixed size over the frequent phrases of the pass before; a bit that two phrases
share costs work, never a result.  Most different phrases are rare pairs, so
pairs are first counted by short hashes.  A hash counts at least as often as
each of its pairs, so none that is frequent gets lost, and only the pairs of
frequent hashes are then counted as text, in one pass with phrases of three.

The frequent phrases then form count streams that are merged in two orders.
In prefix order a phrase meets the counts of its first words, in suffix order
those of its last words.  In the same orders a longer phrase meets the two
phrases that lack its last or its first word, which tells how often a phrase
stands alone.  Spark sorts the streams and merges them in lockstep.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.runs import Runs, codes_of, hashes_of, joint_key, split_runs, text_slices
from ledgerline.llm.tables import corpus_table, utf8
from ledgerline.llm.words import byte_class, kgrams
from ledgerline.sources.store import broadcast_if_small, cut_lineage

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
# A phrase goes if a longer one that holds it reaches this share (in percent) of its count.
COVERED_PERCENT = 100
# Texts counted at once, in bytes, and bits of the map of frequent phrases.
COUNTED_BYTES = 4 << 20
MAP_BITS = 1 << 26
# Different hashes of pairs: many more than pairs, yet short enough to move cheaply.
PAIR_HASHES = 1 << 48

PIECE_ENDS = byte_class([(b, b) for b in b".,;:!?"] + [(0x0A, 0x0D)])
WORD_BYTES = ~(PIECE_ENDS | byte_class([(0x20, 0x20), (0x09, 0x09)]))

# Language and phrase form one column, with a tab between them, to keep the many counted rows short.
COUNTS = "key string, a bigint"


@dataclass
class Places:
    """The words of one slice of texts, and which phrases of ``mapped`` words are frequent there."""

    runs: Runs
    names: pa.Array  # distinct languages
    lang_of: np.ndarray  # number of the language of each word
    hashes: np.ndarray
    frequent: np.ndarray | None
    mapped: int

    @cached_property
    def known(self) -> np.ndarray:
        return _set(self.frequent, kgrams(self.hashes, self.mapped))

    def of_phrases(self, words: int) -> np.ndarray:
        """Where phrases of ``words`` words begin, without those that hold a phrase known as rare."""
        at = np.arange(max(0, len(self.hashes) - words + 1))
        at = at[self.runs.piece[at] == self.runs.piece[at + words - 1]]
        for skipped in range(words - self.mapped + 1 if self.frequent is not None else 0):
            at = at[self.known[at + skipped]]
        return at


def _slices(batches: Iterator[pa.RecordBatch], frequent: Broadcast | None, mapped: int) -> Iterator[Places]:
    for batch in text_slices(batches, "text", COUNTED_BYTES):
        lang, (lang_of, first_row) = batch.column("lang"), codes_of(batch.column("lang"))
        names = lang.take(pa.array(first_row))
        runs = split_runs(batch.column("text"), WORD_BYTES, PIECE_ENDS)
        lang_of = lang_of[runs.text]
        hashes = runs.hashes ^ hashes_of(names)[lang_of] if len(lang_of) else np.empty(0, np.uint64)
        yield Places(runs, names, lang_of, hashes, frequent and frequent.value, mapped)


def _count_pairs(batches: Iterator[pa.RecordBatch], frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    """Counts of hashed pairs of frequent words in each slice of texts."""
    for places in _slices(batches, frequent, 1):
        at = places.of_phrases(2)
        if len(at):
            pairs, counts = np.unique(kgrams(places.hashes, 2)[at] % np.uint64(PAIR_HASHES), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "a"])


def _count(batches: Iterator[pa.RecordBatch], lengths: tuple[int, ...], frequent: Broadcast | None,
           mapped: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of each of ``lengths`` words in each slice of texts.

    The empty phrase stands for every word, so its count is the size of the language.
    """
    for places in _slices(batches, frequent, mapped):
        names, lang_of, (codes, distinct) = places.names, places.lang_of, places.runs.coded
        if 1 in lengths:
            yield _counts(names, pa.array([""] * len(names)), np.bincount(lang_of, minlength=len(names)))
        for words in lengths:
            at = places.of_phrases(words)
            if not len(at):
                continue
            key = joint_key([(lang_of[at], len(names)), *((codes[at + i], len(distinct)) for i in range(words))])
            _, first, counts = np.unique(key, return_index=True, return_counts=True)
            at = at[first]
            parts = [distinct.take(pa.array(codes[at + i])) for i in range(words)]
            phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())).cast("string")
            yield _counts(names.take(pa.array(lang_of[at])), phrases, counts)


def _counts(lang: pa.Array, phrase: pa.Array, a: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pc.binary_join_element_wise(lang, phrase, "\t"), pa.array(a, pa.int64())], ["key", "a"])


def _places(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Where phrases of ``words`` words stand in the bitmap."""
    for batch in batches:
        hashes = split_runs(batch.column("phrase").cast("binary"), WORD_BYTES).hashes
        hashes = hashes ^ np.repeat(hashes_of(batch.column("lang")), words)
        yield pa.RecordBatch.from_arrays([pa.array(_slots(kgrams(hashes, words)[::words]))], ["slot"])


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(MAP_BITS)).astype(np.int64)


def _set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = _slots(hashes)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _bitmap(slots: DataFrame) -> Broadcast:
    """A bit for each value of ``slot``; at most ``MAP_BITS / 8`` bytes reach the driver."""
    place = F.col("slot") + 1
    rows = slots.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for block, part in rows.toLocalIterator():
        bits[(block - 1) * len(part):block * len(part)] = np.frombuffer(bytes(part), np.uint8)
    return slots.sparkSession.sparkContext.broadcast(bits)


def phrase_counts(documents: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """``(lang, phrase, words, a)``: phrases of up to ``longest`` words that occur ``min_count`` times or more.

    The empty phrase (0 words) of a language carries the number of all its words.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8("text").alias("text"))

    def counted(lengths: tuple[int, ...], frequent: Broadcast | None = None, mapped: int = 0) -> DataFrame:
        counts = texts.mapInArrow(partial(_count, lengths=lengths, frequent=frequent, mapped=mapped), COUNTS)
        phrase = F.substring_index("key", "\t", -1)
        return cut_lineage(counts.groupBy("key").agg(F.sum("a").alias("a")).select(
            F.left("key", F.length("key") - F.length(phrase) - 1).alias("lang"), phrase.alias("phrase"),
            F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("words"), "a").where(
            (F.col("a") >= min_count) | (F.col("words") == 0)))

    def frequent_phrases(words: int) -> Broadcast:
        phrases = counts.where(F.col("words") == words).select("lang", "phrase")
        return _bitmap(phrases.mapInArrow(partial(_places, words=words), "slot bigint"))

    counts = counted((1,))
    if longest > 1:
        pairs = texts.mapInArrow(partial(_count_pairs, frequent=frequent_phrases(1)), "pair bigint, a bigint")
        often = pairs.groupBy("pair").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)
        frequent = _bitmap(often.select((F.col("pair") % MAP_BITS).alias("slot")))
        counts = counts.unionByName(counted((2, 3)[:longest - 1], frequent, 2))
    for words in range(4, longest + 1):
        counts = counts.unionByName(counted((words,), frequent_phrases(words - 1), words - 1))
    return counts


def _words(start: Column | int, length: Column) -> Column:
    """``length`` words of the phrase from word ``start`` on, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def cohesion(counts: DataFrame) -> DataFrame:
    """Adds ``l``, ``r``, ``n`` and ``score`` to the phrases of two words or more.

    Cutting a phrase after its first k words gives the counts ``l`` and ``r``
    of both parts and the score ``floor(1000 * a * n / (l * r))``.  The cut with
    the lowest score counts; among equal ones the first.  Products are decimals
    of up to 38 digits, so the division is exact.
    """
    phrases = counts.where(F.col("words") >= 2)
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(
        F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    stream = counts.where(F.col("words") > 0)
    in_prefix_order = cuts.withColumn("part", _words(1, F.col("k"))).join(
        stream.select("lang", F.col("phrase").alias("part"), F.col("a").alias("l")).hint("merge"), ["lang", "part"])
    in_suffix_order = in_prefix_order.withColumn("part", _words(F.col("k") + 1, F.col("words") - F.col("k"))).join(
        stream.select("lang", F.col("phrase").alias("part"), F.col("a").alias("r")).hint("merge"), ["lang", "part"])
    sizes = counts.where(F.col("words") == 0).select("lang", F.col("a").alias("n"))
    score = F.expr("(1000BD * cast(a as decimal(19,0)) * cast(n as decimal(19,0))) "
                   "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    cut = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("cut")
    return in_suffix_order.join(broadcast_if_small(sizes), "lang").groupBy("lang", "phrase", "words", "a").agg(cut).select(
        "lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def extension_counts(counts: DataFrame) -> DataFrame:
    """Per phrase the highest count ``longer`` of a phrase that adds one word before or after it.

    Counts never rise with length, so no longer phrase that holds it has a higher one.
    """
    shorter = F.array(_words(1, F.col("words") - 1), _words(2, F.col("words") - 1))
    return counts.where(F.col("words") >= 3).select("lang", F.explode(shorter).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(
    documents: DataFrame,
    longest: int = LONGEST,
    min_count: int = MIN_COUNT,
    top: int = TOP,
    covered_percent: int = COVERED_PERCENT,
) -> DataFrame:
    """The ``top`` phrases of each language by score: ``(lang, rank, phrase, a, l, r, n, score)``.

    A-Z is lower-cased; spaces and tabs part words, and punctuation and line
    ends part the pieces within which phrases lie.  Overlapping occurrences
    count.  A phrase that a longer one covers is left out.  NULL texts are
    empty, a NULL language is ``und``, repeated rows count as often as they
    occur, and an empty table gives no rows.  Other columns are ignored.
    """
    counts = cut_lineage(phrase_counts(documents, longest, min_count))
    free = cohesion(counts).join(extension_counts(counts).hint("merge"), ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations over all documents."""
    return collocations(corpus_table(spark, sf_dir, "documents"))
