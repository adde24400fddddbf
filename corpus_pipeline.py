"""Prepare a text corpus for training: five stages, each stored before the next one reads it.

Documents in no known language go, one document of each near-duplicate group
stays, documents that hold benchmark passages go, secrets are masked, and the
rest is mixed to the sources' target weights.  Stages take and return the
columns of ``documents``; the last one adds how many words to take of each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import benchmark_hits
from ledgerline.llm.language import UNKNOWN, fit_languages, identify_languages
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.secrets import find_secrets, mask_secrets
from ledgerline.llm.simhash import near_duplicates
from ledgerline.llm.tables import corpus_table
from ledgerline.sources.store import shared_dir


# Documents go for a shared passage of this many words; a shorter benchmark item may occur by chance.
PASSAGE_WORDS = 10


def _packed(docs: DataFrame) -> DataFrame:
    """The texts, with each whole row in the column ``document``, where no added column can replace a part of it."""
    return docs.select("text", F.struct("*").alias("document"))


def identified_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that labelled documents have; texts without letters go."""
    known = identify_languages(_packed(docs), fit_languages(docs)).where(F.col("predicted.lang") != UNKNOWN)
    return known.select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows are told apart by id and text, so NULL and repeated ids are safe, and
    a row that repeats whole stays once.
    """
    named_first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.select(named_first.alias("name"), F.struct("*").alias("document"))
    groups = near_duplicates(docs.select(named_first.alias("doc_id"), "text"))
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("name")).distinct()
    first = F.row_number().over(Window.partitionBy("name").orderBy("name"))
    return rows.join(kept, "name", "left_semi").withColumn("copy", first).where(F.col("copy") == 1).select("document.*")


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ``PASSAGE_WORDS`` words or more of a benchmark item."""
    hits = benchmark_hits(_packed(docs), corpus_table(spark, sf_dir, "benchmark"))
    long = F.exists("benchmark_hits.spans", lambda s: s["end"] - s["start"] >= PASSAGE_WORDS)
    return hits.where(~long).select("document.*")


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and their lengths brought up to date."""
    found = find_secrets(_packed(docs)).withColumn("masked", mask_secrets("text", "secrets"))
    length = F.when(F.size("secrets") > 0, F.length("masked").cast("bigint")).otherwise(F.col("document.n_chars"))
    changed = {"text": F.col("masked"), "n_chars": length}
    return found.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with their sizes, their sources' targets and the words to take."""
    return mix_sources(docs).where(F.col("taken") > 0)


STAGES = [
    ("language_identification", identified_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark_decontamination", uncontaminated_documents),
    ("secret_scan", masked_documents),
    ("source_mixing", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in a new folder under the shared one."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
