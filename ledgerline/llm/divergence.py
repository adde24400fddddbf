"""How the sources of a language differ in their words.

Occurrences are counted by sorting pointers.  A shard of texts stays one Arrow
buffer, and every term in it is a pointer to its first byte.  A multikey sort
compares the pointers eight bytes at a time and goes on only within runs that
are still equal and have bytes left.  Equal runs then give, per source, how
often a term occurs and in how many documents.

Smoothed shares of these counts are compared by ``(p - q)^2 / (p + q)``: between
every two sources of a language over all kept terms, and between a source and
its language for each term that the source uses more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.runs import Runs, codes_of, split_runs, text_slices
from ledgerline.llm.tables import corpus_table, utf8
from ledgerline.llm.words import byte_class
from ledgerline.sources.store import broadcast_if_small, cut_lineage

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SHARD_BYTES = 4 << 20
SCALE = 10**9
TERM_BYTES = byte_class([(0x61, 0x7A), (0x80, 0xFF)])

KEY_BYTES = 8


def _sorted_runs(terms: Runs) -> np.ndarray:
    """A number for each pointer; equal terms have equal numbers."""
    starts, left = terms.offsets[:-1], np.diff(terms.offsets)
    padded = np.concatenate([terms.data, np.zeros(KEY_BYTES, np.uint8)])
    keys = np.ndarray(len(terms.data) + 1, ">u8", padded, strides=(1,))
    run = np.zeros(len(starts), np.int64)
    open_, depth, runs = np.arange(len(starts)), 0, 0
    while len(open_):
        unused = np.clip(KEY_BYTES - (left[open_] - depth), 0, KEY_BYTES - 1).astype(np.uint64) * np.uint64(8)
        key = keys[starts[open_] + depth].astype(np.uint64) >> unused << unused
        order = np.argsort(key, kind="stable") if not depth else np.lexsort((key, run[open_]))
        open_, key = open_[order], key[order]
        new = np.ones(len(open_), bool)
        new[1:] = (key[1:] != key[:-1]) | (run[open_[1:]] != run[open_[:-1]])
        run[open_] = runs + np.cumsum(new)
        runs += int(new.sum())
        depth += KEY_BYTES
        open_ = open_[left[open_] > depth]
    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", SHARD_BYTES):
        lang, source = batch.column("lang"), batch.column("source")
        group_of, first_row = codes_of(lang, source)
        terms = split_runs(batch.column("text"), TERM_BYTES)
        if not len(terms.text):
            continue
        key = _sorted_runs(terms) * len(first_row) + group_of[terms.text]
        order = np.argsort(key, kind="stable")  # keeps the order of texts within a run
        key, text = key[order], terms.text[order]
        new = np.append(True, key[1:] != key[:-1])
        first = np.flatnonzero(new)
        documents = np.add.reduceat(new | np.append(True, text[1:] != text[:-1]), first, dtype=np.int64)
        rows = pa.array(first_row[group_of[text[first]]])
        yield pa.RecordBatch.from_arrays(
            [lang.take(rows), source.take(rows), terms.values.take(pa.array(order[first])).cast("string"),
             pa.array(np.diff(np.append(first, len(key)))), pa.array(documents)],
            ["lang", "source", "term", "count", "documents"])


def term_counts(documents: DataFrame) -> DataFrame:
    """``(lang, source, term, count, documents)``: occurrences of each term, and documents that hold it.

    Terms are runs of letters, with A-Z lower-cased; every character beyond ASCII counts as a letter.
    """
    return documents.select("lang", "source", utf8("text").alias("text")).mapInArrow(
        _count, "lang string, source string, term string, count bigint, documents bigint").groupBy(
        "lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(SCALE * count / total)`` in whole numbers; ``count`` is at most ``total``, below 9e15."""
    whole, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch], totals: dict[str, dict[str, int]]) -> Iterator[pa.RecordBatch]:
    """Sums of differences over the terms of this task, for every two sources of a language.

    Rows are terms with their counts per source; ``totals`` holds each source's smoothed total.
    """
    names = {lang: pa.array(total) for lang, total in totals.items()}
    sums = {lang: np.zeros((len(total), len(total)), np.int64) for lang, total in totals.items()}
    for batch in batches:
        for lang in batch.column("lang").unique():
            uses = batch.filter(pc.equal(batch.column("lang"), lang)).column("sources")
            term = pc.list_parent_indices(uses).to_numpy()
            source, count = (pc.struct_field(uses.flatten(), i) for i in (0, 1))
            total = np.array(list(totals[lang.as_py()].values()))
            smoothed = np.full((len(uses), len(total)), 2, np.int64)
            smoothed[term, pc.index_in(source, names[lang.as_py()]).to_numpy()] += count.to_numpy()
            shares = share(smoothed, total)
            for i, one in enumerate(shares.T):
                sums[lang.as_py()][i] += difference(one[:, None], shares).sum(0)
    for lang, value in sums.items():
        for i, source in enumerate(names[lang]):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(value)), pa.array([source.as_py()] * len(value)), names[lang], pa.array(value[i])],
                ["lang", "source", "item", "value"])


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Every source with every other one of its language, and how far their shares of the kept terms differ."""
    totals: dict[str, dict[str, int]] = {}
    for row in groups.where(F.col("terms") > 0).toLocalIterator():
        totals.setdefault(row.lang, {})[row.source] = row.total
    sums = kept.select("lang", "sources").mapInArrow(
        partial(_pair_sums, totals=totals), "lang string, source string, item string, value bigint").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    return groups.select("lang", "source").join(others, "lang").where(F.col("source") != F.col("item")).join(
        sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))


def _terms(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms of which a source has a greater share than its language, and by how much the shares differ."""
    uses = kept.select("lang", F.col("term").alias("item"), "lang_count", F.inline("sources")).join(
        broadcast_if_small(groups), ["lang", "source"])

    def share_of(count: str, total: str) -> str:
        return f"1 + cast({SCALE} as decimal(10,0)) * ({count} + 2) div {total}"

    return uses.withColumns({"p": F.expr(share_of("count", "total")), "q": F.expr(share_of("lang_count", "lang_total"))}) \
        .where(F.col("p") > F.col("q")).select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` compares the source with each other source of the language,
    part ``term`` lists the ``top`` terms that set it apart from the language.
    A language keeps the terms found in ``min_documents`` of its documents; one
    without such terms has pairs of value 0.  One row per source and language
    goes to the driver, fewer than the result has.

    NULL in ``text``, ``lang`` or ``source`` reads as the empty text, repeated
    rows count as often as they occur, and an empty table gives no rows.  Other
    columns are ignored.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = cut_lineage(term_counts(texts).groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "count")).alias("sources"), F.sum("count").alias("lang_count"),
        F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_words"))
    words = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("count").alias("words"))
    groups = cut_lineage(
        texts.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(sizes, "lang", "left")
        .select("lang", "source", "terms", (F.coalesce("words", F.lit(0)) + 2 * F.col("terms")).alias("total"),
                (F.col("lang_words") + 2 * F.col("terms")).alias("lang_total")))
    by_source = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pairs(kept, groups).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_source).alias("rank"))
    terms = _terms(kept, groups).select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", F.row_number().over(by_source).alias("rank"))
    return pairs.unionByName(terms.where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of all documents differ."""
    return source_divergence(corpus_table(spark, sf_dir, "documents"))
