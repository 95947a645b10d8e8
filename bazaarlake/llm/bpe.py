"""Byte-pair encoding without a merge loop, and decoding by offsets.

The usual encoder repeats "merge the best pair" until none is left. This one
walks a word from left to right over the longest vocabulary entries that an
Aho-Corasick automaton finds at each place. Two neighbouring tokens stand in
the true result exactly if no merge would have joined material across their
border first; that is looked up per pair. Where a token doesn't fit the one
before it, the next shorter one is tried, and where none fits, the walk steps
back once and marks the place as a dead end. Each place is left for good at
most once, so long words cost linear time.
"""

from __future__ import annotations

import hashlib
import json
import math
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.vocabulary import tokenizer_path, vocabulary_bytes
from bazaarlake.sources.tables import read_table

WORD_END = "</w>"

# Words, and token pairs, whose results a task keeps at hand: some 100 MB.
REMEMBERED = 500_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, all others for the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """The encoder of a vocabulary file whose tokens mark the end of a word.

    The file's text rules are applied as it states them: special tokens are
    found first, the rest is composed (NFC), lower-cased character by character
    and split by the file's pattern; white space is dropped.
    """

    def __init__(self, file: bytes):
        import ahocorasick
        import regex

        spec = json.loads(file)
        vocabulary = spec["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda text: [text]
        self.byte = dict(enumerate(byte_alphabet()))

        # In the automaton, one character ends a word instead of the suffix.
        def own(token: str) -> str:
            return token.removesuffix(WORD_END) + "\0" if token.endswith(WORD_END) else token

        self.size = {i: len(own(t)) for t, i in vocabulary.items() if t not in self.special}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token not in self.special:
                self.automaton.add_word(own(token), i)
        self.automaton.make_automaton()
        ids = {own(t): i for t, i in vocabulary.items() if t not in self.special}
        self.shorter = {i: next((ids[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in ids), None) for t, i in ids.items()}
        self.rank, self.parts = {}, {}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (*pair, rank))
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

        names = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        tokens = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self.text, self.text_at = self._table(tokens)
        self.digits, self.digits_at = self._table([b"%d " % i for i in range(len(tokens))])

    @staticmethod
    def _table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(entries), np.uint8), np.cumsum([0, *map(len, entries)])

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stood at one edge of a token while it was built, and the merge that ended each."""
        found, until = [], math.inf
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            *pair, until = self.parts[token]
            token = pair[side]

    def fit(self, left: int, right: int) -> bool:
        """Would the merges leave these two neighbours apart?

        Of equal merges the leftmost goes first, so one across the border
        precedes the same one inside the right token, but not inside the left.
        """
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            known = self.fits[left, right] = not any(
                (rank := self.rank.get((a, b))) is not None and rank < a_until and rank <= b_until
                for a, a_until in self._edge(left, 1)
                for b, b_until in self._edge(right, 0)
            )
        return known

    def encode_word(self, word: str) -> list[int]:
        text = "".join(map(self.byte.__getitem__, word.encode())) + "\0"
        size, shorter, fits, stop = self.size, self.shorter, self.fits, len(text)
        longest: list[int | None] = [None] * stop
        for end, token in self.automaton.iter(text):
            longest[end + 1 - size[token]] = token
        reachable = bytearray(b"\1") * (stop + 1)
        tokens: list[int] = []
        at, token, last = 0, longest[0], None
        while at < stop:
            while token is not None:
                if reachable[at + size[token]]:
                    fit = True if last is None else fits.get((last, token))
                    if fit or fit is None and self.fit(last, token):
                        break
                token = shorter[token]
            if token is None:
                reachable[at] = 0
                token = tokens.pop()
                at -= size[token]
                last = tokens[-1] if tokens else None
            else:
                tokens.append(token)
                at += size[token]
                last, token = token, longest[at] if at < stop else None
        return tokens

    def _packed(self, word: str) -> bytes:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        packed = self.known[word] = np.array(self.encode_word(word), np.uint32).tobytes()
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        found = []
        for part in self.specials(text):
            if part in self.special:
                found.append(np.uint32(self.special[part]).tobytes())
            elif part:
                if not part.isascii():
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                get, packed = self.known.get, self._packed
                found += [get(word) or packed(word) for word in self.pieces(part.lower())]
        return np.frombuffer(b"".join(found), np.uint32)

    @staticmethod
    def _gather(ids: np.ndarray, table: np.ndarray, at: np.ndarray) -> bytes:
        if not len(ids):
            return b""
        sizes = at[ids + 1] - at[ids]
        ends = np.cumsum(sizes)
        return table[np.repeat(at[ids] - ends + sizes, sizes) + np.arange(ends[-1])][:-1].tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens as the file writes them, joined by spaces, in UTF-8: the file names no other decoder."""
        return self._gather(ids.astype(np.int64), self.text, self.text_at)

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, joined by spaces."""
        return self._gather(ids.astype(np.int64), self.digits, self.digits_at)


def bpe_ids(vocabulary: bytes):
    """A column function: text in, its token ids out; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(vocabulary)
        for column in columns:
            ids = [bpe.encode(text.as_py() or "") for text in column]
            flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(flat))

    return encode


def bpe_text(vocabulary: bytes):
    """A column function: token ids in, the decoded text out."""

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(vocabulary)
        for column in columns:
            yield pa.array([bpe.decode(np.array(ids.as_py() or [], np.int64)).decode() for ids in column], pa.string())

    return decode


def bpe_digests(vocabulary: bytes):
    """A column function: text in; number of ids, SHA-256 of the decimal ids and of the decoded text out.

    Encodes and decodes in one pass, so the ids of long texts never leave the task.
    """

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(vocabulary)
        names = ("n_tokens", "ids_sha256", "decoded_sha256")
        for column in columns:
            counts, ids_sha, text_sha = [], [], []
            for text in column:
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(bpe.decimal(ids)).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())], names)

    return digest


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; count its tokens and fingerprint both results."""
    vocabulary = vocabulary_bytes(spark, tokenizer_path("word_bpe_49k.json"))
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", bpe_digests(vocabulary)(F.col("text").cast("string")).alias("found"))
    return found.select("doc_id", "found.*")
