"""Secret scans: known credential forms, and strings that a tokenizer can't compress.

Ordinary words, names and identifiers are long tokens of a trained vocabulary;
keys and passwords are not and break into pieces of one or two characters. Long
unbroken strings with few characters per token are therefore taken for secrets,
unless they are digests of a known length, numbers, UUIDs, or names and paths
whose parts are words.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.vocabulary import tokenizer_path, vocabulary_bytes
from bazaarlake.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")

# A credential's name in any case of letters, then its value of 6 characters or more.
ASSIGNMENT = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS_KEY = 6, 20

UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
CHARS_PER_TOKEN = 2.2
DIGEST_LENGTHS = (32, 40, 48, 56, 64, 96, 128)
KNOWN_HARMLESS = re.compile(
    r"[0-9]+|[/_=+-]+"  # numbers; rulers
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
)

# Separators and capitals cost a name tokens that its words don't need, so these are judged one by one.
NAME = re.compile(r"[A-Za-z/_=+-]+|([A-Za-z]+[0-9]{0,4}[-_/])+[A-Za-z]*[0-9]{0,4}")
PART = re.compile(r"[A-Za-z]+")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
SHORT_PART, CHARS_PER_WORD_TOKEN = 3, 2

# Splits text before it is broken into tokens of the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = "array<struct<kind:string,start:int,stop:int,value_start:int>>"


def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _is_digest(text: str) -> bool:
    return len(text) in DIGEST_LENGTHS and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text) is not None


def _is_name(text: str, encode) -> bool:
    """Whether the text has several parts and each is short or made of words."""
    parts = PART.findall(text)
    return len(parts) > 1 and NAME.fullmatch(text) is not None and all(
        len(part) <= SHORT_PART or len(part) >= CHARS_PER_WORD_TOKEN * sum(len(encode(" " + word.lower())) for word in WORD.findall(part))
        for part in parts
    )


def find_secrets(text: str, encode, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[str, int, int, int]]:
    """Spans of one text as (kind, start, stop, start of the secret itself), in order of start, then kind."""
    spans = [("assign", *m.span(), m.start(1)) for m in ASSIGNMENT.finditer(text) if m.end(1) - m.start(1) >= MIN_VALUE]
    if "AKIA" in text:
        spans += [("access", *m.span(), m.start()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= MIN_ACCESS_KEY]
    spans += [("hex", *m.span(), m.start()) for m in HEX_STRING.finditer(text)]
    base = list(spans)
    for m in UNBROKEN.finditer(text):
        if KNOWN_HARMLESS.fullmatch(m[0]) or _is_digest(m[0]) or any(start < m.end() and m.start() < stop for _, start, stop, _ in base):
            continue
        if len(m[0]) < chars_per_token * len(encode(m[0])) and not _is_name(m[0], encode):
            spans.append(("random", *m.span(), m.start()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(ranks: bytes, chars_per_token: float = CHARS_PER_TOKEN):
    """A column function: text in, its secrets' ``SPANS`` out, in code points."""

    @F.arrow_udf(SPANS)
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _encoding(ranks).encode_ordinary
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("value_start", pa.int32())]))
        for column in columns:
            found = (find_secrets(text.as_py() or "", encode, chars_per_token) for text in column)
            yield pa.array([[dict(zip(("kind", "start", "stop", "value_start"), s, strict=True)) for s in spans] for spans in found], kind)

    return scan


def redaction(ranks: bytes, mark: str = "<secret>", chars_per_token: float = CHARS_PER_TOKEN):
    """A column function: text in, the same text with ``mark`` in place of each secret out.

    A credential's name stays; a text without secrets comes back unchanged, NULL as NULL.
    """

    def clean(text: str | None, encode) -> str | None:
        if not text:
            return text
        kept, at = [], 0
        for _, _, stop, start in sorted(find_secrets(text, encode, chars_per_token), key=lambda s: (s[3], s[2])):
            if start >= at:
                kept += [text[at:start], mark]
            at = max(at, stop)
        return "".join([*kept, text[at:]])

    @F.arrow_udf("string")
    def redact(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _encoding(ranks).encode_ordinary
        for column in columns:
            yield pa.array([clean(text.as_py(), encode) for text in column], pa.string())

    return redact


def scan_secrets(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets`` (``SPANS``) of every input row; NULL and empty texts have none."""
    return docs.select(F.col(doc_id).alias("doc_id"), secret_spans(ranks)(F.col(text).cast("string")).alias("secrets"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets does each document hold, and where?"""
    ranks = vocabulary_bytes(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    found = scan_secrets(read_table(spark, tables_dir, "documents"), ranks)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.stop.cast("string"))), ",")

    def of_kind(kind: str):
        return F.filter("secrets", lambda s: s.kind == kind)

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("secrets", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
