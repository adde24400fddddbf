"""Corpus tables and the helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Texts go to Python workers in slices of about this many bytes, so the memory
# of a task follows this number and the longest text, not the batch size.
SLICE_BYTES = 4 << 20


def corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One corpus table of the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def utf8(column: Column | str) -> Column:
    """A text column as its UTF-8 bytes; NULL becomes the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def byte_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a binary array, each of about ``limit`` bytes and one value at least."""
    start, size = 0, 0
    lengths = pc.binary_length(values).to_numpy(zero_copy_only=False)
    for i, length in enumerate(lengths):
        if size and size + length > limit:
            yield values.slice(start, i - start)
            start, size = i, 0
        size += length
    if start < len(values):
        yield values.slice(start)


def fold(key: str, folds: int) -> Column:
    """The fold of a row, a number below ``folds``: CRC-32 of the key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows ``(doc_id, label, rows_of_label)`` of each label, the same on every run.

    ``rows_of_label`` counts all rows of the label, so a model can restore the
    true proportions.  NULL labels and NULL ids are left out.  The result is
    bounded by the number of labels times ``per_label``.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    totals = rows.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("rows_of_label"))
    picked = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label).drop("_n")
    return picked.join(totals, F.col(label) == F.col("_label")).drop("_label")
