"""Mix document sources to target weights by weighted sampling without replacement.

Every source gets a share of the corpus's words by weight, at most
``max_repeats`` times its own size.  A source whose target exceeds its size
first contributes complete epochs; the rest is drawn by Efraimidis-Spirakis
sampling: each document gets an exponential key scaled by its quality, and
documents are taken in key order until the budget is filled.

Because a draw is a prefix of the key order, one boundary key per source
decides it.  Key ranges are summed first, and only the range that crosses the
budget is put in order, so no task ever sorts a whole source and texts are
never shuffled.  Keys derive from ids and texts, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import corpus_table
from ledgerline.sources.store import broadcast_if_small, cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Documents in one key range on average.
RANGE_ROWS = 10_000
SYMBOLS = "#$%&*!|<>{}[]=~^\\"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def text_quality(text: str) -> Column:
    """A sampling weight from 0.1 to 1 that falls with the share of symbols in the text."""
    length = F.length(text)
    symbols = length - F.length(F.translate(text, SYMBOLS, ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * symbols / F.when(length > 0, length)), F.lit(0.1))


def source_key(source: str) -> Column:
    """A source name as a key that is never NULL, in the same code point order; NULL gives the empty text."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to ``(of_source, source_size)``, one row per source key.

    Weights repeat over the sources in code point order, NULL last.  Targets
    add up to all sizes; a source is held at ``max_repeats`` times its size and
    its excess goes to the others by weight.  Sources fill up in the order of
    capacity per weight, so a running sum over that order finds the common level.
    """
    order = [F.col("of_source") == "", F.col("of_source")]
    by_name = Window.orderBy(*order)
    cycle = F.array(*[F.lit(w) for w in weights])
    rows = sizes.select(
        "of_source", "source_size", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("cap"))
    everything, filling = Window.partitionBy(), Window.orderBy(F.col("cap") / F.col("weight"), *order)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumns({"level": left / weight_left, "place": F.row_number().over(filling)})
    below_cap = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("place"))
    return rows.withColumn("level", F.min_by("level", below_cap).over(everything)).select(
        "of_source", "source_size", F.least(F.col("level") * F.col("weight"), F.col("cap")).alias("target"))


def _boundaries(rows: DataFrame, targets: DataFrame, ranges: int) -> DataFrame:
    """Per source: its epochs, the key at which its budget ends, and the share taken of that key's words."""
    budget = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("budget", F.round("target").cast("bigint") - F.col("epochs") * F.col("source_size"))
    rows = rows.withColumn("key_range", F.floor((1 - F.exp(-F.col("key"))) * ranges))
    crosses = (F.col("before") < F.col("budget")) & (F.col("before") + F.col("words") >= F.col("budget"))
    upto = F.sum("words").over(Window.partitionBy("of_source").orderBy("key_range"))
    crossing = rows.groupBy("of_source", "key_range").agg(F.sum("size").alias("words")).withColumn(
        "before", upto - F.col("words")).join(budget, "of_source").where(crosses).select(
        "of_source", "key_range", "before", "budget")
    upto = F.sum("words").over(Window.partitionBy("of_source").orderBy("key"))
    ends = rows.join(crossing, ["of_source", "key_range"]).groupBy("of_source", "key", "before", "budget").agg(
        F.sum("size").alias("words")).withColumn("before", F.col("before") + upto - F.col("words")).where(crosses)
    ends = ends.select("of_source", F.col("key").alias("end_key"),
                       ((F.col("budget") - F.col("before")) / F.col("words")).alias("end_share"))
    return budget.join(ends, "of_source", "left").drop("budget")


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    quality: Column | None = None,
) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``taken`` to documents.

    ``taken`` is the number of words the mix takes of a document, repeats
    counted: a whole number of epochs, plus the document's words if it is drawn.
    The one document that crosses a source's budget gives only the words that
    fit.  ``quality`` is a weight above 0 for drawing a document, such as a
    quality score; the share of symbols decides if it is not given.  NULL and blank texts have size 0 and are taken 0 times; a NULL source
    is a source of its own.  Identical rows share one key and are taken alike.
    Columns with the names of added ones are replaced; all others stay.
    """
    added = ["size", "source_size", "target", "taken"]
    kept = [c for c in documents.columns if c not in added]
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    weight = F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(1e-6)) if quality is not None else text_quality("text")
    measured = documents.select(F.struct(*kept).alias("document"), word_count("text").alias("size"),
                                source_key("source").alias("of_source"), (-F.log(uniform) / weight).alias("key"))
    rows = cut_lineage(measured.select("of_source", "size", "key"))
    sizes = rows.groupBy("of_source").agg(F.sum("size").alias("source_size"))
    ends = cut_lineage(_boundaries(
        rows, source_targets(sizes, weights, max_repeats), 1 + rows.count() // RANGE_ROWS))
    drawn = F.when(F.col("key") < F.col("end_key"), F.col("size")).when(
        F.col("key") == F.col("end_key"), F.round(F.col("size") * F.col("end_share")).cast("bigint")).otherwise(0)
    return measured.join(broadcast_if_small(ends), "of_source").withColumn(
        "taken", F.col("epochs") * F.col("size") + drawn).select("document.*", *added)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    return mix_sources(corpus_table(spark, sf_dir, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken")
