"""Token counts against whole-text encoding."""

from __future__ import annotations

import os
import random

import sentencepiece

from ledgerline.llm import tokens


def test_counts_equal_whole_text_encoding(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    parts = ["a", "b ", " ", "  ", "word", "\n", "▁", "é", "\t", "<s>", "漢", "=", "▁▁ "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(500)]
    texts += ["long text " * 30_000, "x" * 5000, None]
    with open(path, "rb") as file:
        out = tokens.count_tokens(documents(list(enumerate(texts))), file.read()).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in out} == {
        i: (len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for i, t in enumerate(texts)}


def test_remembered_words_are_bounded_by_their_length(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_CHARACTERS", 5000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL_FILE)
    with open(path, "rb") as file:
        counter = tokens.TokenCounter(file.read())
    for i in range(20):
        text = f"{i}x" * 1000 + " word"
        assert counter.count([text]) == [len(counter.model.encode(text))]
        assert sum(map(len, counter.known)) < 10_000


def test_empty_table_and_extra_columns(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL_FILE)
    with open(path, "rb") as file:
        model = file.read()
    table = documents([(1, "a b"), (1, "a b"), (None, "")]).selectExpr("*", "1 as n_tokens", "'x' as n_bytes")
    assert tokens.count_tokens(table.limit(0), model).count() == 0
    assert sorted(r.n_bytes for r in tokens.count_tokens(table, model).collect()) == [0, 3, 3]
