"""Find passages of benchmark items in documents by winnowed fingerprints.

Documents and items are cut into words, and of every window of consecutive
word 5-grams only the least hash is kept as a fingerprint.  Two texts that
share ten words in a row always share a fingerprint.  Matching fingerprints
are joined, once per place in a document and item, and each match is extended
over every ten words around it that the item holds too, so every shared span of
ten words or more is found whole.  The work grows with the words of a document,
also where both texts repeat a word many times.  Items of fewer words have a
single fingerprint, of all their words, and match only as a whole.

The join is a hash join whose build side, the benchmark's fingerprints, is
broadcast in blocks of bounded size.  A benchmark of any size passes through
the same scan block by block; documents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import byte_slices, corpus_table, utf8
from ledgerline.llm.words import BASE, Postings, kgrams, mixed, split_words, winnow

SPAN_WORDS = 10
GRAM_WORDS = 5
# Bytes of benchmark text in one broadcast block.
BLOCK_BYTES = 32 << 20
SCAN_BYTES = 1 << 20
HITS = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


def item_windows(windows: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Hashes that tell apart windows of words and the items that hold them."""
    return mixed(windows * np.uint64(BASE) + items.astype(np.uint64))


@dataclass
class ItemIndex:
    """Fingerprints of a block of benchmark items, and the windows of words to extend matches over."""

    names: list[str]
    windows: np.ndarray  # sorted
    long: Postings
    short: dict[int, Postings]

    @classmethod
    def build(cls, items: list[tuple[str, bytes]], span: int = SPAN_WORDS, k: int = GRAM_WORDS) -> ItemIndex:
        words = split_words(pa.array([text for _, text in items], pa.binary()))
        hashes, counts = words.hashes, np.diff(words.first)
        at, prints = winnow(words, k, span - k + 1)
        prints, owner = np.unique(np.stack([prints, words.text_of(at).astype(np.uint64)]), axis=1)
        owner = owner.astype(np.int64)
        windows = kgrams(hashes, span)
        starts = np.arange(len(windows))
        item = words.text_of(starts)
        whole = starts + span <= words.first[item + 1]
        short = {}
        for size in np.unique(counts[(counts > 0) & (counts < span)]).tolist():
            texts = np.flatnonzero(counts == size)
            short[size] = Postings.build(
                kgrams(hashes, size)[words.first[texts]], texts, np.zeros(len(texts), np.int64))
        return cls([name for name, _ in items], np.unique(item_windows(windows[whole], item[whole])),
                   Postings.build(prints, owner, np.zeros(len(owner), np.int64)), short)

    def matches(self, texts: pa.Array, span: int = SPAN_WORDS, k: int = GRAM_WORDS) -> tuple[np.ndarray, dict]:
        """Word counts, and per text with a match its word spans and item numbers."""
        words = split_words(texts)
        hashes, found = words.hashes, {}

        def add(starts: np.ndarray, size: int, items: np.ndarray) -> None:
            """Adds occurring windows of ``size`` words; those that overlap or touch in a row become one span."""
            text = words.text_of(starts)
            for pair in np.unique(text * len(self.names) + items).tolist():
                t, i = divmod(pair, len(self.names))
                found.setdefault(t, ([], set()))[1].add(i)
            new = np.flatnonzero((np.diff(starts, prepend=-size - 1) > size) | (np.diff(text, prepend=-1) != 0))
            last = np.append(new[1:], len(starts))[:len(new)] - 1
            for t, a, b in zip(text[new].tolist(), starts[new].tolist(), (starts[last] + size).tolist()):
                found[t][0].append((a - int(words.first[t]), b - int(words.first[t])))

        at, prints = winnow(words, k, span - k + 1)
        mine, theirs = self.long.look_up(prints)
        if len(mine):
            windows, place, item = kgrams(hashes, span), at[mine], self.long.text[theirs]
            text = words.text_of(place)
            # Every shared window holds a shared fingerprint, so it starts at most this far before one.
            for back in range(span - k + 1):
                start = place - back
                inside = (start >= words.first[text]) & (start + span <= words.first[text + 1])
                start, owner = start[inside], item[inside]
                wanted = item_windows(windows[start], owner)
                same = self.windows[np.minimum(np.searchsorted(self.windows, wanted), len(self.windows) - 1)] == wanted
                add(start[same], span, owner[same])
        for size, postings in self.short.items():
            mine, theirs = postings.look_up(kgrams(hashes, size))
            inside = mine + size <= words.first[words.text_of(mine) + 1]
            add(mine[inside], size, postings.text[theirs[inside]])
        return np.diff(words.first), found


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _scan(index):
    """Arrow function that adds a broadcast block's hits to those of earlier blocks."""
    @F.arrow_udf(HITS)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out, names = [], index.value.names
        for part in byte_slices(texts, SCAN_BYTES):
            known = earlier.slice(len(out), len(part))
            counts, found = index.value.matches(part)
            rows = [{"n_words": n, "spans": [], "items": []} for n in counts.tolist()]
            if known.null_count < len(known):
                for row, old in zip(rows, known.to_pylist()):
                    row |= {"spans": old["spans"], "items": old["items"]}
            for i, (spans, items) in found.items():
                spans += [(s["start"], s["end"]) for s in rows[i]["spans"]]
                rows[i]["spans"] = [{"start": a, "end": b} for a, b in merge_spans(spans)]
                rows[i]["items"] = sorted({*rows[i]["items"], *(names[x] for x in items)})
            out += rows
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ("items", pa.list_(pa.string()))]))

    return scan.asNondeterministic()


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds ``benchmark_hits`` to documents: word count, hit word spans and ids of matching items.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case.  Spans count words from 0, end exclusive.  NULL texts have no words;
    items with a NULL id or no words match nothing; items that share an id count
    once.  An empty documents table gives an empty result, an empty benchmark no
    hits.  An earlier column of that name is replaced and all others stay.
    """
    benchmark = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item"), utf8("text").alias("text"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    out = documents.withColumn("benchmark_hits", F.lit(None).cast(HITS))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = documents.sparkSession.sparkContext.broadcast(
            ItemIndex.build(sorted((r["item"], bytes(r["text"])) for r in rows)))
        out = out.withColumn("benchmark_hits", _scan(index)(utf8("text"), "benchmark_hits"))
    return out


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its words, words inside benchmark passages, and the items they come from."""
    hits = benchmark_hits(corpus_table(spark, sf_dir, "documents").select("doc_id", "text"),
                          corpus_table(spark, sf_dir, "benchmark")).select("doc_id", "benchmark_hits.*")
    covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return hits.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
