"""Nearest neighbours by inner product with a permutation index.

A fixed set of pivot vectors describes every vector by the order of its nearest
pivots.  Each block of vectors is indexed on its own: one inverted file per
pivot lists the vectors that have the pivot among their nearest, and its place
in their order.  A query walks the files of its own nearest pivots, adding up
how well the places agree, which ranks the block by footrule distance between
the orders.  The best part of the block is then ranked again by exact products.

Every vector is indexed and every query visits every block, in groups of
bounded size: blocks of queries meet blocks of vectors, and each such group
returns only its nearest few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import corpus_table

NEAREST = 20
QUERY_STEP = 20
PIVOTS = 256
# Nearest pivots that describe a vector.
ORDER_LENGTH = 64
# Vectors, and queries, in one group.
BLOCK_ROWS = 20_000
# Part of a block ranked by exact products, and the least number of vectors.
RERANKED_SHARE = 0.15
RERANKED_LEAST = 1000


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :length]


class PermutationIndex:
    """Inverted files from pivots to vectors, for one block of vectors in id order."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, length: int = ORDER_LENGTH):
        self.vectors, self.pivots, self.length = vectors, pivots, min(length, len(pivots))
        order = nearest_pivots(vectors, pivots, self.length)
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.rows, self.places = np.divmod(by_pivot, self.length)
        self.files = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def candidates(self, query_order: np.ndarray, size: int) -> np.ndarray:
        """The ``size`` vectors whose pivot order is closest to the query's; ties go to the first."""
        if size >= len(self.vectors):
            return np.arange(len(self.vectors))
        # A shared pivot shortens the footrule distance by twice its distance from the end of the list.
        agreement = np.zeros(len(self.vectors), np.int64)
        for place, pivot in enumerate(query_order):
            file = slice(self.files[pivot], self.files[pivot + 1])
            agreement[self.rows[file]] += self.length - np.maximum(self.places[file], place)
        key = agreement * len(agreement) - np.arange(len(agreement))
        return np.sort(np.argpartition(-key, size)[:size])


def search_block(group: pa.Table, pivots: np.ndarray, nearest: int) -> pa.Table:
    """The nearest vectors of one block for each query of one block."""
    group = group.sort_by("vec_id")
    is_query, ids = group["is_query"].to_numpy(), group["vec_id"].to_numpy()
    vectors = np.array(group["vector"].combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
    stored, known, queries, out = vectors[~is_query], ids[~is_query], np.flatnonzero(is_query), []
    if len(stored) and len(queries):
        index = PermutationIndex(stored, pivots)
        size = max(RERANKED_LEAST, int(len(stored) * RERANKED_SHARE))
        for query, order in zip(queries, nearest_pivots(vectors[queries], pivots, index.length)):
            rows = index.candidates(order, size)
            rows = rows[known[rows] != ids[query]]
            scores = stored[rows] @ vectors[query]
            best = np.lexsort((known[rows], -scores))[:nearest]
            out.append((np.full(len(best), ids[query]), known[rows[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` of rows that have an id and a finite, non-zero vector of the usual length."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (usual.length if usual else 0))


def nearest_vectors(vectors: DataFrame, is_query, nearest: int = NEAREST, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row its nearest other vectors, ties to the smaller id.

    ``is_query`` is a condition on ``vec_id``.  Rows without an id and vectors
    that are NULL, zero, of unusual length or hold NULL or non-finite components
    take no part.  A query with fewer other vectors gets them all.
    """
    rows = usable_vectors(vectors)
    picked = rows.groupBy(F.xxhash64("vector").alias("hash")).agg(F.any_value("vector").alias("vector"))
    pivots = np.array([r.vector for r in picked.orderBy("hash").limit(PIVOTS).collect()])
    counts = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if(is_query).alias("queries")).first()
    blocks, query_blocks = 1 + counts["all"] // block_rows, 1 + counts["queries"] // block_rows

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, query: bool) -> DataFrame:
        return rows.select(
            "*", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_blocks - 1).cast("bigint"))).alias(other),
            F.lit(query).alias("is_query"))

    groups = dealt(rows, "block", blocks, "query_block", query_blocks, False).unionByName(
        dealt(rows.where(is_query), "query_block", query_blocks, "block", blocks, True))
    found = groups.groupBy("block", "query_block").applyInArrow(
        lambda group: search_block(group, pivots, nearest), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return nearest_vectors(corpus_table(spark, sf_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
