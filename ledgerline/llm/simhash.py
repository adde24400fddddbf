"""Near-duplicate documents by SimHash, linked through covering hash tables.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Two documents are linked when their fingerprints differ in few bits, and
linked documents form components.

Candidates come from covering locality-sensitive hashing.  Every bit position
gets a non-zero vector of ``radius + 1`` bits, and every non-zero mask vector
``v`` defines a table that keeps the positions whose vector has an odd overlap
with ``v``.  The positions in which two fingerprints differ span at most
``radius`` dimensions, so some ``v`` is orthogonal to all of them: that table
keeps none of the differing bits and the pair meets there, always.

Fingerprints that meet in a bucket are compared exactly.  A bucket emits a
spanning forest of its links, never its pairs, so a group of thousands of
copies costs as many rows as it has members.  A bucket too large for one task
is dealt out again by the tables of another bit order until it fits; no link
is lost, because each set of tables covers every pair by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import corpus_table, utf8
from ledgerline.operators.components import connected_components
from ledgerline.sources.store import cut_lineage

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Shingles whose bits are added up at once, and distinct fingerprints compared in one task.
SHINGLE_BLOCK = 1 << 16
BUCKET_ROWS = 20_000


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one UTF-8 text, as a signed 64-bit integer.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text of
    fewer words than a shingle has one shingle; a text without words gets 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.append(gaps, len(joined))[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), SHINGLE_BLOCK):
        stop = ends[at:at + SHINGLE_BLOCK].tolist()
        start = starts[at:at + len(stop)].tolist()
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(start, stop)), np.uint64, len(stop))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view(np.int64)[0])


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """Arrow function from UTF-8 texts to fingerprints."""
    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return fingerprint.asNondeterministic()


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """The ``2 ** (radius + 1) - 1`` bit masks of one covering family, as signed integers.

    ``level`` picks another order of the bit positions, and so another family.
    """
    size = (1 << radius + 1) - 1
    order = range(BITS) if not level else np.random.default_rng(level).permutation(BITS)
    vectors = [int(p) % size + 1 for p in order]
    masks = (sum(1 << bit for bit, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, size + 1))
    return [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of signed 64-bit fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _forest(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between distinct fingerprints of one bucket."""
    edges, rest = [], members
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            near = distance(rest, node) <= radius
            if near.any():
                queue.extend(found := rest[near])
                edges.extend((int(node), int(x)) for x in found)
                rest = rest[~near]
    return edges


def _bucket_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Links within whole buckets; ``keys`` is sorted.  Most buckets are stars and need no search."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    first = np.repeat(prints[starts], sizes)
    far = distance(prints, first) > radius
    star = ~np.repeat(np.logical_or.reduceat(far, starts), sizes) & (prints != first)
    found = [np.stack([first[star], prints[star]], 1)]
    for at in np.flatnonzero(np.logical_or.reduceat(far, starts) & (sizes > 2)):
        if edges := _forest(prints[starts[at]:starts[at] + sizes[at]], radius):
            found.append(np.array(edges, np.int64))
    return np.concatenate(found)


def bucket_edges(batches: Iterator[pa.RecordBatch], radius: int, bucket_rows: int) -> Iterator[pa.RecordBatch]:
    """Edges of the buckets in rows sorted by bucket; rows of larger buckets come back as they are.

    Output rows are ``(a, b, open)``: two linked fingerprints, or the bucket
    and fingerprint of a row still to be dealt out.
    """
    def rows(pairs: np.ndarray, still_open: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(np.full(len(pairs), still_open))],
            names=["a", "b", "open"])

    keys, prints, too_large = np.empty(0, np.int64), np.empty(0, np.int64), None
    for batch in chain(batches, [None]):
        if batch is not None:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if too_large is not None:
                end = int(np.searchsorted(keys, too_large, "right"))
                if end:
                    yield rows(np.stack([keys[:end], prints[:end]], 1), True)
                keys, prints = keys[end:], prints[end:]
            whole = int(np.searchsorted(keys, keys[-1], "left")) if len(keys) else 0
        else:
            whole = len(keys)
        if whole:
            sizes_at = np.flatnonzero(np.r_[True, keys[1:whole] != keys[:whole - 1]])
            large = np.repeat(s := np.diff(np.r_[sizes_at, whole]), s) > bucket_rows
            if large.any():
                yield rows(np.stack([keys[:whole][large], prints[:whole][large]], 1), True)
            if not large.all():
                yield rows(_bucket_links(keys[:whole][~large], prints[:whole][~large], radius), False)
            keys, prints = keys[whole:], prints[whole:]
        if len(keys) > bucket_rows:
            too_large = keys[0]
            yield rows(np.stack([keys, prints], 1), True)
            keys, prints = keys[:0], prints[:0]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(a, b)`` edges that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct values in its column ``fingerprint``.  Two values
    within the distance are always connected, directly or through others that
    are.  Values without a near one have no edge.
    """
    rows = prints.select(F.lit(0).cast("bigint").alias("bucket"), "fingerprint")
    level, edges = 0, None
    while True:
        masks = F.array(*[F.lit(m).cast("bigint") for m in covering_masks(max_bits, level)])
        dealt = rows.select("bucket", "fingerprint", F.posexplode(masks).alias("table", "mask")).select(
            F.xxhash64("bucket", "table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"),
            "fingerprint")
        found = cut_lineage(
            dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
                lambda batches: bucket_edges(batches, max_bits, bucket_rows), "a bigint, b bigint, open boolean"))
        links = found.where(~F.col("open")).select("a", "b")
        edges = links if edges is None else edges.unionByName(links)
        rows = found.where("open").select(F.col("a").alias("bucket"), F.col("b").alias("fingerprint"))
        level += 1
        if rows.isEmpty():
            return edges.distinct()


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document.

    ``fingerprint`` has 16 lowercase hex digits; ``component_id`` is the
    smallest ``doc_id`` reachable over links of ``max_bits`` or fewer differing
    bits, the document itself included.  NULL and blank texts have fingerprint
    zero and are linked like any other.  Repeated rows keep their repeats.
    Rows with a NULL id take part and get their component's smallest id, which
    is NULL only if no member has one.  Other columns are ignored.
    """
    prints = cut_lineage(documents.select(
        "doc_id", fingerprints(shingle_words)(utf8("text")).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    components = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    joined = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = joined.join(least, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate component."""
    return near_duplicates(corpus_table(spark, sf_dir, "documents"))
