"""Token counts of whole texts with a SentencePiece model.

Only lengths leave the Python workers.  Texts arrive in slices balanced by
bytes.  No piece of the model continues past a word into the space behind it,
so a text can be cut before every run of spaces without changing its tokens.
Each slice therefore encodes every distinct word once, as one batch, however
long its texts are, and a worker remembers the lengths of recent words.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import byte_slices, corpus_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# Characters of words that a worker remembers before it starts afresh, and what each word counts beside its own.
REMEMBERED_CHARACTERS = 12_000_000
WORD_OVERHEAD = 20
# SentencePiece writes a space as this character; in a text it means a space too.
SPACE = "▁"
_PARTS = re.compile(" +[^ ]*|[^ ]+")


class TokenCounter:
    """Counts tokens as ``encode`` of the whole text would return them."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.cuts = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.known: dict[str, int] = {}
        self.remembered = 0

    def parts(self, text: str) -> list[str]:
        """Parts whose token counts add up to the text's; the model itself puts a space before each."""
        if not self.cuts or not text:
            return [text]
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        if "" not in words:
            return words
        first, *rest = _PARTS.findall(text)
        return [first, *(part[1:] or SPACE for part in rest)]

    def learn(self, parts: set[str]) -> None:
        if self.remembered > REMEMBERED_CHARACTERS:
            self.known.clear()
            self.remembered = 0
        new = list(parts - self.known.keys())
        self.remembered += sum(map(len, new)) + WORD_OVERHEAD * len(new)
        self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        self.known[SPACE] = 1  # one space at the end of a text

    def count(self, texts: list[str]) -> list[int]:
        split = [self.parts(text) for text in texts]
        try:
            return [sum(map(self.known.__getitem__, parts)) for parts in split]
        except KeyError:
            self.learn(set().union(*split))
            return [sum(map(self.known.__getitem__, parts)) for parts in split]


def token_counts(model: bytes):
    """Arrow function from texts to token counts."""
    state: list[TokenCounter] = []

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if not state:
            state.append(TokenCounter(model))
        return pa.array([n for part in byte_slices(texts) for n in state[0].count(part.to_pylist())], pa.int64())

    return count


def count_tokens(documents: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` per document, for its whole text.

    Begin, end and other added tokens are not counted, and their names inside a
    text are ordinary text.  A NULL text counts as empty: 0 bytes, 0 tokens.
    Repeated rows and NULL ids stay, an empty table gives an empty result, and
    other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), token_counts(model)(text).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents; the model defaults to the 32k one in ``TOKENIZER_DIR``."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return count_tokens(corpus_table(spark, sf_dir, "documents"), file.read())
