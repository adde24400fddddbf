"""Short document fingerprints that tell how alike two texts are.

A text's word shingles are hashed once.  One-permutation MinHash deals the
hashes into bins and keeps the least of each.  A bin that stays empty takes the
value of another: every bin has its own random order of all bins, the same for
all texts, and copies the first filled one in it, so two texts tend to borrow
from the same place.  Only the low bits of each bin are stored.  Two unlike
bins agree in those bits by chance at a known rate, which the likeness of two
fingerprints is corrected for.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.runs import Runs, split_runs
from ledgerline.llm.tables import byte_slices, corpus_table, utf8
from ledgerline.llm.words import byte_class, kgrams, mixed

SHINGLE_WORDS = 5
BINS = 256
BITS = 4  # of each bin; two bins fill one byte
# Texts hashed at once.
BLOCK_TEXTS = 4096
WORD_BYTES = ~byte_class([(0x20, 0x20), (0x09, 0x0D)])


@lru_cache(maxsize=1)
def _turns() -> np.ndarray:
    """For each bin (row), when its order comes to each other bin (column)."""
    random = np.random.default_rng(1)
    return np.array([random.permutation(BINS) for _ in range(BINS)], np.int16)


def _shingles(words: Runs, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the texts they stand in; a text of fewer words is one shingle."""
    sizes = np.bincount(words.text, minlength=texts)
    starts = np.cumsum(sizes) - sizes
    hashes, text = [], []
    for size in range(1, SHINGLE_WORDS + 1):
        grams = kgrams(words.hashes, size)
        if size < SHINGLE_WORDS:
            short = np.flatnonzero(sizes == size)
            hashes.append(grams[starts[short]])
            text.append(short)
        elif len(grams):
            whole = words.text[:len(grams)] == words.text[size - 1:]
            hashes.append(grams[whole])
            text.append(words.text[:len(grams)][whole])
    return np.concatenate(hashes), np.concatenate(text)


def _fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of packed bits per text; a text without words has none set."""
    hashes, text = _shingles(split_runs(texts, WORD_BYTES), len(texts))
    empty = np.iinfo(np.uint64).max
    least = np.full((len(texts), BINS), empty, np.uint64)
    np.minimum.at(least.reshape(-1), text * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes)
    filled = least != empty
    for i in np.flatnonzero(filled.any(1) & ~filled.all(1)):
        there = np.flatnonzero(filled[i])
        gaps = np.flatnonzero(~filled[i])
        least[i, gaps] = least[i, there[_turns()[np.ix_(gaps, there)].argmin(1)]]
    # Mixed with the bin's number, so that one value in many bins agrees with another by chance in few of them.
    low = (mixed(least + np.arange(BINS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint8) & np.uint8((1 << BITS) - 1)
    low[~filled.any(1)] = 0
    return low[:, ::2] << BITS | low[:, 1::2]


@F.arrow_udf(T.BinaryType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    parts = (block.slice(at, BLOCK_TEXTS) for block in byte_slices(texts) for at in range(0, len(block), BLOCK_TEXTS))
    return pa.array([row.tobytes() for part in parts for row in _fingerprints(part)], pa.binary())


@F.arrow_udf(T.DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of equal shingles, estimated from the share of equal bins; NULL without two fingerprints."""
    missing = pc.or_(a.is_null(), b.is_null()).to_numpy(zero_copy_only=False)
    one, other = (np.frombuffer(b"".join(x or bytes(BINS * BITS // 8) for x in column.to_pylist()), np.uint8)
                  for column in (a, b))
    differ = (one ^ other).reshape(len(a), -1)
    equal = ((differ >> BITS == 0).sum(1) + (differ & (1 << BITS) - 1 == 0).sum(1)) / BINS
    chance = 1 / (1 << BITS)
    return pa.array(np.maximum(0, (equal - chance) / (1 - chance)), mask=missing)


def fingerprint(text: str) -> Column:
    """The fingerprint of a whole text, as ``BINS * BITS / 8`` bytes; equal texts have equal ones.

    A-Z is lower-cased and ASCII white space parts words.  A NULL text is
    empty; texts without words have all bits clear.
    """
    return _fingerprint(utf8(text))


def likeness(a: str, b: str) -> Column:
    """How much of their shingles two fingerprinted texts share, from 0 to 1."""
    return _likeness(F.col(a), F.col(b))


def with_next(documents: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """Adds ``next_<column>``: the columns of the document with the next higher id; after the last comes the first.

    The ids are cut into ``buckets`` ranges of about equal size.  The document
    that opens a range also goes to the range before it, so each range is
    ordered by itself and a text moves once.  Rows with equal ids follow each
    other in the order of ``columns``; a row without an id has no next one.
    """
    steps = [i / buckets for i in range(buckets)]
    first, cuts = documents.agg(F.min("doc_id"), F.percentile_approx("doc_id", steps, 20 * buckets)).first()
    bounds = np.unique([first, *cuts]) if cuts else np.zeros(1)

    @F.arrow_udf("array<int>")
    def ranges(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(int(bounds[0])).to_numpy(zero_copy_only=False)
        own = np.searchsorted(bounds, known, "right") - 1
        opens = bounds[own] == known
        return pa.array([[b, (b - 1) % len(bounds)] if o else [b] for b, o in zip(own.tolist(), opens.tolist())],
                        pa.list_(pa.int32()))

    named = documents.where(F.col("doc_id").isNotNull())
    order = Window.partitionBy("_range").orderBy("_ahead", "doc_id", *columns)
    following = named.select("*", F.posexplode(ranges("doc_id")).alias("_ahead", "_range")).select(
        "*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where(F.col("_ahead") == 0)
    return following.drop("_ahead", "_range").unionByName(
        documents.where(F.col("doc_id").isNull()), allowMissingColumns=True)


def edited_fingerprints(documents: DataFrame, buckets: int | None = None) -> DataFrame:
    """Fingerprints of all documents and of texts whose second half the next document's start replaces.

    Shows how the likeness of fingerprints follows a known change:
    ``near_edited`` compares a text with its edited form, ``near_next`` with the
    next document.  Half the length is rounded down to whole characters.

    A NULL text is empty, repeated rows stay, and an empty table gives no rows.
    A row without an id has no next document: nothing replaces its second half,
    and ``near_next`` is NULL.  Other columns are ignored.
    """
    buckets = buckets or 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("print", fingerprint("text"))
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half),
                      F.coalesce(F.substring("next_text", F.lit(1), half), F.lit("")))
    compared = with_next(texts, ["text", "print"], buckets).select(
        "doc_id", length.cast("bigint").alias("n_chars"), edited.alias("edited"), "print", "next_print").select(
        "*", fingerprint("edited").alias("edited_print"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.lower(F.hex("print")).alias("fingerprint"), F.lower(F.hex("edited_print")).alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"), likeness("print", "next_print").alias("near_next"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and with neighbours."""
    return edited_fingerprints(corpus_table(spark, sf_dir, "documents"))
