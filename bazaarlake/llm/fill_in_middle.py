"""Fill-in-the-middle examples: a text cut in three and put in a new order.

Cuts fall between lines, sentences or words. They are found with a wavelet
matrix over the classes of a text's bytes: adding up the ranks of the classes
that end a unit counts the units before any place, and a bisection on these
ranks finds the place where a given unit ends. One matrix serves many texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.textbytes import slices
from bazaarlake.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of bytes. A byte within a character has its own, so that ranks also count characters.
OTHER, INNER, SPACE, SENTENCE_END, LINE_END = range(5)
CLASS_BITS = 3
UNIT_ENDS = {"line": (LINE_END,), "sentence": (SENTENCE_END, LINE_END), "word": (SPACE, LINE_END)}

BYTE_CLASS = np.full(256, OTHER, np.uint8)
BYTE_CLASS[0x80:0xC0] = INNER
BYTE_CLASS[[9, 32]] = SPACE
BYTE_CLASS[[ord(c) for c in ".!?"]] = SENTENCE_END
BYTE_CLASS[10] = LINE_END

EXAMPLE = "n int, form string, prefix_chars int, middle_chars int, output string"


class BitRanks:
    """How many bits are set before any place, from one count per 64 bits."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(np.pad(packed, (0, -len(packed) % 8)).view(np.uint64), np.uint64(0))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64)])

    def __call__(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Rank queries for every class of a sequence of classes."""

    def __init__(self, classes: np.ndarray):
        self.levels: list[tuple[BitRanks, int]] = []
        for level in reversed(range(CLASS_BITS)):
            bits = (classes >> level & 1).astype(bool)
            self.levels.append((BitRanks(bits), int(len(bits) - bits.sum())))
            classes = np.concatenate([classes[~bits], classes[bits]])

    def rank(self, wanted: int, places: np.ndarray) -> np.ndarray:
        """How often the class stands before each place."""
        start = np.zeros_like(places)
        for level, (ones, zeros) in zip(reversed(range(CLASS_BITS)), self.levels, strict=True):
            if wanted >> level & 1:
                start, places = zeros + ones(start), zeros + ones(places)
            else:
                start, places = start - ones(start), places - ones(places)
        return places - start

    def ends(self, unit: str, places: np.ndarray) -> np.ndarray:
        """How many units end before each place."""
        return sum(self.rank(c, places) for c in UNIT_ENDS[unit])

    def after(self, unit: str, starts: np.ndarray, stops: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Where the given number of units, counted from ``starts``, ends; ``stops`` if fewer do."""
        wanted = self.ends(unit, starts) + units
        low, high = starts.copy(), stops.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self.ends(unit, middle) >= wanted
            high, low = np.where(enough, middle, high), np.where(enough | (low >= high), low, middle + 1)
        return low


def fill_in_middle(unit: str = "line", percent: int = 100, spm_percent: int = 50):
    """A column function: text and four random whole numbers in, an ``EXAMPLE`` out.

    The first two numbers choose the cuts, the third whether the text is
    transformed (``percent`` of all), the fourth whether the suffix comes first
    (``spm_percent`` of those). Text that is NULL, empty or holds one of the
    marks stays plain.
    """

    @F.arrow_udf(EXAMPLE)
    def transform(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for text, *numbers in columns:
            drawn = [d.to_numpy(zero_copy_only=False).astype(np.int64) for d in numbers]
            done = [_examples(data, offsets, [d[row : row + len(offsets) - 1] for d in drawn]) for row, data, offsets in slices(text)]
            counts, forms, prefixes, middles, outputs = ([x for part in done for x in part[k]] for k in range(5))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int32()), pa.array(forms, pa.string()), pa.array(prefixes, pa.int32()), pa.array(middles, pa.int32()), pa.array(outputs, pa.binary()).cast(pa.string())],
                ["n", "form", "prefix_chars", "middle_chars", "output"],
            )

    def _examples(data: np.ndarray, offsets: np.ndarray, drawn: list[np.ndarray]) -> tuple[list, ...]:
        matrix = WaveletMatrix(BYTE_CLASS[data])
        starts, stops = offsets[:-1], offsets[1:]
        # A text's last unit may have no end of its own.
        last = np.maximum(stops - 1, starts)
        ended = matrix.ends(unit, stops) - matrix.ends(unit, starts)
        open_end = (stops > starts) & (matrix.ends(unit, stops) == matrix.ends(unit, last))
        n = ended + open_end
        first, second = drawn[0] % (n + 1), drawn[1] % (n + 1)
        cuts = [matrix.after(unit, starts, stops, np.minimum(first, second)), matrix.after(unit, starts, stops, np.maximum(first, second))]
        chars = [at - matrix.rank(INNER, at) for at in (starts, *cuts)]
        raw = data.tobytes()
        marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        forms, outputs = [], []
        for row, (a, b, c, d) in enumerate(zip(starts.tolist(), cuts[0].tolist(), cuts[1].tolist(), stops.tolist(), strict=True)):
            text = raw[a:d]
            if not text or drawn[2][row] % 100 >= percent or any(m in text for m in marks):
                forms.append("plain")
                outputs.append(text)
                continue
            prefix, middle, suffix = (m + part for m, part in zip((marks[0], marks[2], marks[1]), (raw[a:b], raw[b:c], raw[c:d]), strict=True))
            forms.append("spm" if drawn[3][row] % 100 < spm_percent else "psm")
            outputs.append(suffix + prefix + middle if forms[-1] == "spm" else prefix + suffix + middle)
        sizes = [[None if form == "plain" else size for form, size in zip(forms, (chars[k + 1] - chars[k]).tolist(), strict=True)] for k in range(2)]
        return n.tolist(), forms, *sizes, outputs

    return transform


def restored(output: Column, form: Column) -> Column:
    """The original text of a fill-in-the-middle example."""
    before = F.substring_index(output, MIDDLE, 1)
    middle = F.substr(output, F.length(before) + F.lit(len(MIDDLE) + 1))
    psm_prefix = F.substring_index(before, SUFFIX, 1)
    spm_suffix = F.substring_index(before, PREFIX, 1)
    psm = F.concat(F.substr(psm_prefix, F.lit(len(PREFIX) + 1)), middle, F.substr(before, F.length(psm_prefix) + F.lit(len(SUFFIX) + 1)))
    spm = F.concat(F.substr(before, F.length(spm_suffix) + F.lit(len(PREFIX) + 1)), middle, F.substr(spm_suffix, F.lit(len(SUFFIX) + 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def draws(key: Column, seed: int) -> list[Column]:
    """Four random whole numbers below 2**32 that follow from the seed and a row's key; NULL is a key too."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]


def middle_examples(docs: DataFrame, unit: str = "line", percent: int = 100, spm_percent: int = 50, seed: int = 7) -> DataFrame:
    """One example per row of ``docs`` (doc_id, text): doc_id, n (units), form, prefix_chars, middle_chars, output.

    Rows with equal ids and texts give equal examples. ``unit`` is line,
    sentence or word; all characters of a text are kept.
    """
    make = fill_in_middle(unit, percent, spm_percent)
    return docs.select("doc_id", make(F.col("text").cast("string"), *draws(F.col("doc_id"), seed)).alias("e")).select("doc_id", "e.*")


def middle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How is each document cut between its lines, and does it come back whole?"""
    examples = middle_examples(read_table(spark, tables_dir, "documents"))
    digest = F.sha2(F.col("output").cast("binary"), 256)
    back = F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256)
    sizes = [F.col(c).cast("bigint").alias(c) for c in ("prefix_chars", "middle_chars")]
    return examples.select("doc_id", F.col("n").cast("bigint").alias("n"), "form", *sizes, digest.alias("output_sha256"), back.alias("restored_sha256"))
