"""Rule extraction, and held-out accuracy on made-up good and bad texts."""

from __future__ import annotations

import random

from ledgerline.llm import quality


def test_paths_of_a_tree():
    tree = """DecisionTreeClassificationModel
  If (feature 1 <= 0.5)
   If (feature 2 <= 0.25)
    Predict: 1.0
   Else (feature 2 > 0.25)
    Predict: 0.0
  Else (feature 1 > 0.5)
   Predict: 0.0
"""
    assert quality.tree_rules(tree) == {
        (("capitals", "<=", 0.5),), (("capitals", ">", 0.5),),
        (("capitals", "<=", 0.5), ("symbols", "<=", 0.25)), (("capitals", "<=", 0.5), ("symbols", ">", 0.25))}


def test_held_out_accuracy(spark, documents, tmp_path):
    rng = random.Random(11)

    def text(good):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
        if good:
            return " ".join(words)
        return rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(words[:2] * 40), " | ".join(words)])

    rows = [(i, text(i % 3 > 0)) for i in range(300)]
    documents(rows + [(900, None), (901, ""), (0, "repeated id")]).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 3 > 0)) for i in range(300)] + [(5000, 1), (901, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    out = quality.document_quality(spark, str(tmp_path)).collect()
    assert len(out) == len(rows) + 3 and all(0 <= r.score <= 1 for r in out)
    held_out = [r for r in out if r.held_out and r.doc_id in range(1, 300)]
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held_out) >= 0.95 * len(held_out) > 40


def test_no_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.score_quality(documents([(1, "a")]), labels).first().score == 0.5
