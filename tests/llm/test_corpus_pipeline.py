"""The corpus pipeline on a few documents with known faults.  Texts and credentials are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, documents, tmp_path):
    rng = random.Random(5)
    syllables = {"en": ["the", "ing", "er", "on"], "fr": ["eau", "ique", "lé", "re"]}

    def text(lang, n=120):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 5))) for _ in range(n))

    passage = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(i, text(lang), lang, f"s{i % 3}") for i in range(60) for lang in [rng.choice(["en", "fr"])]]
    copied, secret = rows[7][1], "password=0123abcd4567"
    rows += [(100, copied), (101, copied + " x"), (102, "12345 %%%"), (103, None), (None, text("en")), (None, copied),
             (104, text("en") + " " + passage), (105, text("fr") + " " + secret), (106, text("en")), ]
    rows.append(rows[-1])
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.columns[:5] == columns and (k == 4 or len(docs.columns) == 5)
        kept.append(docs.collect())
    ids = [sorted((r.doc_id for r in rows), key=str) for rows in kept]
    assert not {102, 103} & {*ids[0]} and len(kept[0]) == len(rows) - 2
    assert not {100, 101} & {*ids[1]} and ids[1].count(106) == 1 and ids[1].count(None) == 1
    assert len(kept[2]) == len(kept[1]) - 1 and 104 not in ids[2]
    assert ids[3] == ids[2] and not any(secret in r.text for r in kept[3])
    assert all(r.n_chars == len(r.text) for r in kept[3])
    assert {*ids[4]} <= {*ids[3]} and all(0 < r.taken <= 3 * r["size"] for r in kept[4])


def test_columns_of_any_name_stay(spark, documents, tmp_path):
    names = ["key", "_row", "_n", "name", "copy", "document", "masked", "predicted", "secrets", "benchmark_hits"]
    rows = [(i, f"{'red green blue' if i % 2 else 'rot grün blau'} {i * 'x'} password=0123abcd4567", "ed"[i % 2] + "en")
            for i in range(1, 20)]
    extra = {n: F.concat(F.lit(n), F.col("doc_id")) for n in names}
    documents(rows).withColumns(extra).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "red")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    kept = docs.collect()
    assert kept and all(r[n] == f"{n}{r.doc_id}" for r in kept for n in names)


def test_empty_tables(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
