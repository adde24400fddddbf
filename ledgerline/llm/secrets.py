"""Find credentials in texts: known formats, and strings that compression calls novel.

Known formats are assignments to password-like names, access key ids, long hex
strings and private key blocks.  Besides, every string near a sensitive word, on
either side and on other lines too, is a candidate.  It is reported when it
hardly compresses: zstandard is primed with the names used
in the corpus's own assignments and with the text around the candidate, and
the bytes that the candidate adds are compared with its length.  Ordinary
names cost little; random keys cost what they weigh.  Other copies of the
candidate are blanked in that text, so a repeated key stays novel.  Strings whose
letters follow each other as in words are names, unless they hold a digit and
are assigned to a sensitive word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import byte_slices, corpus_table, utf8

KINDS = ("assign", "access", "hex", "private", "novel")
ASSIGNED_LENGTH = 8
ASSIGNMENT = re.compile(
    rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE)
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{12,}")
LONG_HEX = re.compile(rb"[0-9a-f]{32,}")
ASSIGNMENT_WORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")

PRIVATE_KEY = re.compile(rb"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----")
# The lines of a key block that breaks off before its end.
KEY_LINES = re.compile(rb"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/]{16,}+=*+)*+(?:(?:\s|\\[nr])*+[A-Za-z0-9+/]++=*+\s*+\Z)?")

SENSITIVE_WORD = re.compile(rb"passw|pwd|secret|token|api|auth|bearer|credential|private|key")
# Bytes between a sensitive word and a candidate.
REACH = 80
MIN_LENGTH = 12
CANDIDATE = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}+={0,2}" % MIN_LENGTH)
INSIDE = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")
LETTER, DIGIT = re.compile(rb"[A-Za-z]"), re.compile(rb"[0-9]")
ASSIGNED = re.compile(
    rb"(?:passw|pwd|secret|token|api|auth|bearer|credential|private|key)[a-z_]{0,16}[\"']?\s{0,4}[:=]\s{0,4}[\"']?\Z",
    re.IGNORECASE)
ASSIGNED_NAME = re.compile(rb"([A-Za-z_][A-Za-z_]{2,39})[\"']?\x20?[:=]")
CONTEXT_BYTES = 512
MIN_NOVELTY = 0.8
PIECE = re.compile(rb"[A-Za-z0-9]{12,}")
# The pairs of letters most frequent in words: a first letter and all that follow it.
COMMON_PAIRS = frozenset(row[0] + after for row in (
    "aabcdegilmnoprstu belo caehilot daeios eabcdefghilmnopqrstuvxz feio gaei habehilnorst iabcdefglmnoprstv ja ke "
    "laeiloy maeiop nabcdeghilmnopqrstuv oacdefilmnoprstuw paeflor qu rabceghilmnorstu sacehilmoprstu taehilorstyz "
    "uabceilmnoprstx vei wh xet zu").split() for after in row[1:])
MIN_COMMON = 0.6
# Names in the compression dictionary.
DICTIONARY_NAMES = 4096

SECRETS = "array<struct<kind:string,start:int,end:int,novelty:double>>"
_SECRETS_ARROW = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())]))


def known_formats(text: bytes, lower: bytes) -> list[tuple[int, int, str]]:
    """Byte spans of secrets in known formats, leftmost and without overlap per kind."""
    found = []
    if any(word in lower for word in ASSIGNMENT_WORDS):
        found = [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[1]) >= ASSIGNED_LENGTH]
    if b"AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text)]
    if b"PRIVATE KEY" in text:
        for m in PRIVATE_KEY.finditer(text):
            end = text.find(b"-----", m.end())
            if not text.startswith(b"-----END", end):
                end = KEY_LINES.match(text, m.end()).end()
            if end > m.end():
                found.append((m.end(), end, "private"))
    return found + [(m.start(), m.end(), "hex") for m in LONG_HEX.finditer(text)]


def near_strings(text: bytes, lower: bytes) -> Iterator[tuple[int, int]]:
    """Byte spans of all strings with a letter that stand within ``REACH`` of a sensitive word or hold one."""
    done = 0
    for word in SENSITIVE_WORD.finditer(lower):
        at = max(done, word.start() - REACH)
        while at > done and text[at - 1] in INSIDE:
            at -= 1
        while m := CANDIDATE.search(text, at, word.end() + REACH + MIN_LENGTH):
            m = CANDIDATE.match(text, m.start())
            at = m.end()
            if LETTER.search(m[0]):
                yield m.span()
        done = at


def like_words(string: bytes) -> bool:
    """Whether most neighbouring characters are pairs of letters as in words; separators and capitals start words."""
    text = string.decode()
    pairs = [a + b for a, b in zip(text, text[1:]) if a.isalnum() and b.isalnum() and not (a.islower() and b.isupper())]
    return sum(pair.lower() in COMMON_PAIRS for pair in pairs) >= MIN_COMMON * len(pairs)


def is_name(text: bytes, start: int, end: int) -> bool:
    """Whether a string is made of words, and is no value with a digit assigned to a sensitive word."""
    string = text[start:end]
    return like_words(string) and not (DIGIT.search(string) and ASSIGNED.search(text, max(0, start - 48), start))


class Novelty:
    """Marginal compressed bytes of a string against its surroundings and a dictionary of names."""

    def __init__(self, names: list[str]):
        primer = zstandard.ZstdCompressionDict(
            " ".join(reversed(names)).encode() + b" password secret token key ",
            dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False)

    def of(self, text: bytes, start: int, end: int) -> float:
        string, length = text[start:end], end - start
        # One length more on both sides, so that a copy at the edge is seen whole.
        before = text[max(0, start - CONTEXT_BYTES - length):start]
        after = text[end:end + CONTEXT_BYTES + length]
        repeated = False
        for piece in (string, *PIECE.findall(string)):
            if piece in before or piece in after:
                repeated, blank = True, b" " * len(piece)
                before, after = before.replace(piece, blank), after.replace(piece, blank)
        if repeated and like_words(string):
            return 0.0
        context = before[-CONTEXT_BYTES:] + b" " + after[:CONTEXT_BYTES] + b" "
        size = len(self.compressor.compress(context))
        return min(1.0, max(0.0, (len(self.compressor.compress(context + string)) - size) / length))


def text_secrets(text: bytes, novelty: Novelty, min_novelty: float = MIN_NOVELTY) -> list[dict]:
    """All secrets of one text by start, then kind; positions count characters, ends are exclusive."""
    lower = text.lower()
    found = [(*span, None) for span in known_formats(text, lower)]
    taken = bytearray(len(text) if found else 0)
    for start, end, *_ in found:
        taken[start:end] = b"x" * (end - start)
    for start, end in near_strings(text, lower):
        if any(taken[start:end]) or is_name(text, start, end):
            continue
        if (value := novelty.of(text, start, end)) >= min_novelty:
            found.append((start, end, "novel", value))
    if not found:
        return []
    found.sort(key=lambda x: (x[0], KINDS.index(x[2])))
    out, at, characters = [], 0, 0
    for start, end, kind, value in found:
        characters += len(text[at:start].decode("utf-8", "replace"))
        at = start
        out.append({"kind": kind, "start": characters, "novelty": value,
                    "end": characters + len(text[start:end].decode("utf-8", "replace"))})
    return out


def assigned_names(documents: DataFrame, limit: int = DICTIONARY_NAMES) -> list[str]:
    """The names most documents assign values to, most frequent first, at most ``limit`` of them."""
    @F.arrow_udf("array<string>")
    def names(texts: pa.Array) -> pa.Array:
        found = ((t.as_py() if t.is_valid else b"") for t in texts)
        return pa.array([sorted({m.decode() for m in ASSIGNED_NAME.findall(t)}) if b"=" in t or b":" in t else []
                         for t in found], pa.list_(pa.string()))

    rows = documents.select(F.explode(names(utf8("text"))).alias("name")).groupBy("name").count()
    return [r.name for r in rows.orderBy(F.desc("count"), "name").limit(limit).collect()]


def find_secrets(documents: DataFrame, min_novelty: float = MIN_NOVELTY) -> DataFrame:
    """Adds ``secrets`` to documents: kind, character span and, for novel strings, novelty.

    NULL and blank texts have none.  Kinds may overlap; novel strings overlap no
    other kind.  An earlier column of that name is replaced, all others stay.
    """
    names, state = assigned_names(documents), []

    @F.arrow_udf(SECRETS)
    def secrets(texts: pa.Array) -> pa.Array:
        if not state:
            state.append(Novelty(names))
        return pa.array([text_secrets(t, state[0], min_novelty)
                         for part in byte_slices(texts) for t in part.to_pylist()], _SECRETS_ARROW)

    return documents.withColumn("secrets", secrets.asNondeterministic()(utf8("text")))


def mask_secrets(text: str, secrets: str, mask: str = "[secret]") -> Column:
    """The text with every secret span replaced by ``mask``; overlapping spans give one mask."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(F.col(text), done["at"] + 1, s["start"] - done["at"])
        return F.when(s["end"] <= done["at"], done).when(
            s["start"] < done["at"], F.struct(done["text"].alias("text"), s["end"].alias("at"))
        ).otherwise(F.struct(F.concat(done["text"], between, F.lit(mask)).alias("text"), s["end"].alias("at")))

    rest = F.aggregate(secrets, start, step, lambda done: F.concat(
        done["text"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, rest).otherwise(F.col(text))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: secrets in known formats by kind, their digest, and all secret spans."""
    found = find_secrets(corpus_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    def joined(rows: Column | str) -> Column:
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined("secrets").alias("spans"))
