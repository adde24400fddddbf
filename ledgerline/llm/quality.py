"""Score text quality with a sparse ensemble of rules over text statistics.

A few statistics of every whole text are computed with built-in column
functions.  A random forest over labelled documents proposes rules: each path
from a tree's root is a conjunction of conditions on the statistics.  A
logistic regression with a lasso penalty weighs all rules and drops most of
them, and the rest are compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import corpus_table, fold, labelled_sample
from ledgerline.sources.store import cut_lineage

FOLDS = 5
THRESHOLD = 0.3
# Labelled documents per label that rules are learned from.
SAMPLE_DOCUMENTS = 10_000
TREES = 12
DEPTH = 3
LASSO = 0.001
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "#$%&*!|<>{}[]=~^\\@_+"

Condition = tuple[str, str, float]


def text_statistics(text: str) -> dict[str, Column]:
    """Named statistics of a text; NULL counts as empty, and shares of nothing are 0."""
    text = F.coalesce(text, F.lit(""))
    length, words = F.length(text), F.split(text, r"[ \t\n\r]+")

    def share(characters: str) -> Column:
        return F.coalesce(1 - F.length(F.translate(text, characters, "")) / F.when(length > 0, length), F.lit(0.0))

    return {
        "characters": length.cast("double"),
        "capitals": share(CAPITALS),
        "symbols": share(SYMBOLS),
        "digits": share("0123456789"),
        "gaps": share(" \n"),
        "distinct": F.size(F.array_distinct(words)) / F.size(words),
    }


STATISTICS = ["characters", "capitals", "symbols", "digits", "gaps", "distinct"]


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """All paths from the root of a tree, as conjunctions, from Spark's description of the tree."""
    rules, path = set(), []
    for depth, feature, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", description, re.M):
        path = [p for p in path if p[0] < len(depth)] + [(len(depth), (STATISTICS[int(feature)], sign, float(value)))]
        rules.add(tuple(sorted(condition for _, condition in path)))
    return rules


def rule_column(rule: tuple[Condition, ...]) -> Column:
    holds = F.lit(True)
    for name, sign, value in rule:
        holds &= F.col(name) <= value if sign == "<=" else F.col(name) > value
    return holds.cast("double")


@dataclass
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights of all rules that hold."""

    intercept: float
    weights: dict[tuple[Condition, ...], float]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + rule_column(rule) * weight
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, label: str = "label", weight: str = "weight") -> RuleEnsemble:
    """Learns from rows of statistics with a 0/1 label and a weight.

    Without rows the score is 0.5; with a single label it is close to that label.
    """
    labels = {r[0] for r in labelled.select(label).distinct().collect()}
    if len(labels) < 2:
        return RuleEnsemble({0: -4.0, 1: 4.0}.get(next(iter(labels), None), 0.0), {})
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol=label, weightCol=weight, numTrees=TREES, maxDepth=DEPTH, seed=7).fit(rows)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return RuleEnsemble(0.0, {})
    held = labelled.select(label, weight, *[rule_column(rule).alias(f"r{i}") for i, rule in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="rules").transform(held)
    lasso = LogisticRegression(
        featuresCol="rules", labelCol=label, weightCol=weight, elasticNetParam=1.0, regParam=LASSO,
        standardization=False, maxIter=60).fit(held)
    return RuleEnsemble(lasso.intercept, {
        rule: w for rule, w in zip(rules, lasso.coefficients.toArray().tolist()) if w})


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` per document: how likely it is of good quality, from 0 to 1.

    Rules are learned from at most ``SAMPLE_DOCUMENTS`` documents per label,
    outside the held-out fold; every document is scored on its whole text.
    NULL and blank texts are scored like any other, repeated rows keep their
    repeats, and other columns are ignored.
    """
    statistics = cut_lineage(documents.select(
        "doc_id", *[column.alias(name) for name, column in text_statistics("text").items()]))
    sample = labelled_sample(labels.where(fold("doc_id", FOLDS) != 0), "quality", SAMPLE_DOCUMENTS)
    labelled = statistics.join(F.broadcast(sample), "doc_id").select(
        *STATISTICS, F.col("quality").alias("label"),
        F.greatest(F.lit(1.0), F.col("rows_of_label") / SAMPLE_DOCUMENTS).alias("weight"))
    return statistics.select("doc_id", fit_rules(cut_lineage(labelled)).score().alias("score"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out from learning."""
    scores = score_quality(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "labels"))
    return scores.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
