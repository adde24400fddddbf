"""Restored spellings and held-out accuracy.  Words and texts are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np

from ledgerline.llm import toxicity


def plain_model(text):
    """Log probabilities as the character model of one text, counted without Spark."""
    codes = [ord(c) - 96 if "a" <= c <= "z" else 0 for c in text]
    counts = np.full((toxicity.CODES,) * 4, 0.01)
    for gram in zip(codes, codes[1:], codes[2:], codes[3:]):
        counts[gram] += 1
    return np.log(counts / counts.sum(-1, keepdims=True)).astype(np.float32)


def test_disguises_are_undone():
    model = plain_model("  grumbot is a snarfle and zoot " * 50)
    for text in ("you 6 gruмbot", "plain words only", "", "in 2027 we saw"):
        assert toxicity.disguised_words(text.encode(), model) == []
    for text in ("a sn4rfl3 !", "x snarrrfle", "s n a r f l e", "see s.n.a.r.f.l.e now", "$narfle"):
        assert b"snarfle" in toxicity.disguised_words(text.encode(), model), text
    assert toxicity.disguised_words(b"zo0t", model) == [b"zoot"]


def test_the_likeliest_spelling_is_found_in_tokens_of_any_length():
    rng = random.Random(8)
    model = np.log(np.random.default_rng(8).dirichlet(np.ones(toxicity.CODES), (toxicity.CODES,) * 3)).astype(np.float32)

    def score(text):
        codes = [0, 0, 0, *(ord(c) - 96 if "a" <= c <= "z" else 0 for c in text), 0]
        return sum(float(model[tuple(codes[i:i + 4])]) for i in range(len(codes) - 3))

    for _ in range(100):
        token = "".join(rng.choices("ab1|0x", k=rng.randint(1, 9)))
        runs = ["".join(run) for _, run in itertools.groupby(token)]
        options = [[x * n for x in toxicity.LOOKALIKES.get(run[0], run[0]) for n in ((1, 2) if len(run) > 2 else (len(run),))]
                   for run in runs]
        best = max(map("".join, itertools.product(*options)), key=score)
        assert toxicity.restore(token.encode(), model).decode() == best
    # Separate words between plain letters are settled one by one, however long the token is.
    short = [toxicity.restore(b"xyz" + t + b"xyz", model)[3:-3] for t in (b"1a0", b"|b1")]
    assert toxicity.restore(b"xyz1a0xyz|b1" * 20_000 + b"xyz", model) == (b"xyz" + short[0] + b"xyz" + short[1]) * 20_000 + b"xyz"


def test_spaced_doubled_and_final_disguises_are_undone():
    model = plain_model("  you are a loser and an idiot or an ass hello all " * 50)
    cases = {"you are a l o s e r": b"loser", "a$$": b"ass", "what an a$$ !": b"ass", "iiddiioott": b"idiot", "4ss!": b"ass",
             "aassss": b"ass", "iidiot": b"idiot", "l0s3r!": b"loser"}
    for text, word in cases.items():
        assert word in b" ".join(toxicity.disguised_words(text.encode(), model)).split(), text


def test_held_out_accuracy(spark, documents, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(3, 8))) for _ in range(400)]

    def text(toxic, disguised=False):
        chosen = rng.choices(words, k=rng.randint(10, 150))
        for _ in range(3 * toxic):
            word = rng.choice(["snarfle", "grumbot", "zootling"])
            chosen.insert(rng.randrange(len(chosen)), word.replace("o", "0").replace("a", "4") if disguised else word)
        return " ".join(chosen)

    rows = [(i, text(i % 4 == 0)) for i in range(400)]
    rows += [(1000, text(True, True)), (1001, text(True, True)), (1002, None), (1003, ""), (0, "repeated id")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [(1003, None), (5000, 1)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = toxicity.document_toxicity(spark, str(tmp_path)).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    held_out = [r for r in out if r.held_out and 0 < r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held_out) >= 0.97 * len(held_out) > 80
    by_id = {r.doc_id: r.predicted for r in out}
    assert (by_id[1000], by_id[1001], by_id[1002], by_id[1003]) == (1, 1, 0, 0)


def test_no_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    frame = documents([(1, "a"), (2, None)])
    model = toxicity.fit_toxicity(frame, labels)
    assert [r.toxicity for r in toxicity.score_toxicity(frame, model).collect()] == [0.5, 0.5]
    assert toxicity.score_toxicity(documents([]), model).count() == 0
