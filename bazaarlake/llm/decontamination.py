"""Benchmark decontamination: short test items found inside long documents.

The share of an item's five-word shingles that a document holds is its
containment. MinHash estimates the overlap of sets of similar size, so the
items are partitioned by size, and for each partition the documents are cut
into overlapping windows of about that size. A window and an item with a common
MinHash value are a candidate pair; the pair counts only after the exact
containment in the whole document has been computed.

All this happens where the documents are read: only matches leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.textbytes import ALPHANUMERIC, LOWER_ASCII, RangeHasher, shingles, slices, words
from bazaarlake.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8

# A window shares a fifth of its shingles or more with an item it holds, so 64
# coordinates miss such an item with a probability of about one in a million.
COORDINATES = 64
SMALLEST_WINDOW = 8

# Items of fewer shingles would share less of a window; each of their shingles is looked up.
FEW_SHINGLES = 5

# Items are sent to the tasks in blocks of at most this many bytes of text.
BLOCK_BYTES = 16 << 20

MATCHES = "array<struct<item:int,shared:int,size:int>>"


def _shingles(hasher: RangeHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lowered = LOWER_ASCII[data]
    starts, ends, first = words(lowered, offsets, ALPHANUMERIC)
    return shingles(hasher.ranges(hasher.prefix(lowered), starts, ends), first, SHINGLE_WORDS)


def _coordinate(values: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th pseudo-random order of 32-bit values."""
    factor = np.uint32((0x9E3779B1 * (2 * k + 1)) & 0xFFFFFFFF | 1)
    values = (values ^ np.uint32((0x85EBCA6B * (k + 1)) & 0xFFFFFFFF)) * factor
    return (values ^ (values >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


class ItemIndex:
    """Items by size class, each with its exact shingles and its MinHash values."""

    def __init__(self, texts: list[str]):
        self.hasher = RangeHasher(17)
        self.items: list[np.ndarray] = []
        for _, data, offsets in slices(pa.array(texts, pa.string())):
            found, bounds = _shingles(self.hasher, data, offsets)
            self.items += [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        sizes = np.array([len(i) for i in self.items], np.int64)
        few = np.flatnonzero((sizes > 0) & (sizes < FEW_SHINGLES))
        values = np.concatenate([np.zeros(0, np.uint64), *(self.items[i] for i in few)])
        order = np.argsort(values, kind="stable")
        self.few = values[order], np.repeat(few, sizes[few])[order]
        # Class c holds the items of up to SMALLEST_WINDOW * 2 ** c shingles.
        size_class = np.ceil(np.log2(np.maximum(sizes, SMALLEST_WINDOW) / SMALLEST_WINDOW)).astype(int)
        self.classes = {
            int(c): [self._postings(np.flatnonzero((size_class == c) & (sizes >= FEW_SHINGLES)), k) for k in range(COORDINATES)]
            for c in np.unique(size_class[sizes >= FEW_SHINGLES])
        }

    def _postings(self, members: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        values = np.array([_coordinate(self.items[i].astype(np.uint32), k).min() for i in members], np.uint32)
        order = np.argsort(values, kind="stable")
        return values[order], members[order]

    def candidates(self, found: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) pairs that share a MinHash value in some window, or a shingle if the item has few.

        Windows are two neighbouring blocks of the slice's shingles; one that
        reaches over several rows stands for each of them.
        """
        pairs: set[tuple[int, int]] = set()
        values, members = self.few
        if len(values):
            low_at, high_at = (np.searchsorted(values, found, side=side) for side in ("left", "right"))
            hits = np.flatnonzero(low_at < high_at)
            rows = np.searchsorted(bounds, hits, side="right") - 1
            for row, a, b in zip(rows.tolist(), low_at[hits], high_at[hits], strict=True):
                pairs.update((row, int(item)) for item in members[a:b])
        if not self.classes:
            return pairs
        low = found.astype(np.uint32)
        for k in range(COORDINATES):
            blocks, width, size_class = _coordinate(low, k), 1, 0
            while size_class <= max(self.classes):
                while width < SMALLEST_WINDOW << size_class:
                    if len(blocks) % 2:
                        blocks = np.append(blocks, np.uint32(0xFFFFFFFF))
                    blocks, width = np.minimum(blocks[::2], blocks[1::2]), 2 * width
                if size_class in self.classes:
                    values, members = self.classes[size_class][k]
                    windows = np.minimum(blocks, np.append(blocks[1:], np.uint32(0xFFFFFFFF)))
                    low_at = np.searchsorted(values, windows)
                    hits = np.flatnonzero(values[np.minimum(low_at, len(values) - 1)] == windows)
                    for window, value in zip(hits.tolist(), windows[hits], strict=True):
                        a, b = np.searchsorted(values, value), np.searchsorted(values, value, side="right")
                        rows = range(
                            int(np.searchsorted(bounds, window * width, side="right")) - 1,
                            int(np.searchsorted(bounds, min((window + 2) * width, len(found)))),
                        )
                        pairs.update((row, int(item)) for row in rows for item in members[a:b])
                size_class += 1
        return pairs

    def matches(self, column: pa.Array, containment: float) -> list[list[dict]]:
        out: list[list[dict]] = [[] for _ in range(len(column))]
        if not self.classes and not len(self.few[0]):
            return out
        for start, data, offsets in slices(column):
            found, bounds = _shingles(self.hasher, data, offsets)
            row_set: tuple[int, np.ndarray] = (-1, found)
            for row, item in sorted(self.candidates(found, bounds)):
                if row_set[0] != row:
                    row_set = row, np.sort(found[bounds[row] : bounds[row + 1]])
                own, wanted = row_set[1], self.items[item]
                if not len(own):
                    continue
                shared = int((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).sum())
                if shared >= containment * len(wanted):
                    out[start + row].append({"item": item, "shared": shared, "size": len(wanted)})
        return out


def contained_items(texts: list[str], containment: float = CONTAINMENT):
    """A column function: text in, the ``MATCHES`` among ``texts`` out."""

    @F.arrow_udf(MATCHES)
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(texts)
        kind = pa.list_(pa.struct([("item", pa.int32()), ("shared", pa.int32()), ("size", pa.int32())]))
        for column in columns:
            yield pa.array(index.matches(column, containment), kind)

    return search


def item_blocks(items: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[list]:
    """The items' rows in blocks of about ``block_bytes`` of text, one block at a time on the driver."""
    size = items.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        own = items if blocks == 1 else items.where(F.pmod(F.xxhash64(text), F.lit(blocks)) == block)
        yield own.collect()


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and test item it holds: doc_id, item_id, containment, n_shared, n_shingles.

    ``docs`` has doc_id and text, ``items`` item_id and text. An item of fewer
    than five words is one shingle and is found only in a text of just these
    words. NULL or empty texts match nothing. Repeated rows give repeated
    results. The documents are read once per block of items.
    """
    result = None
    for block in item_blocks(items.select("item_id", F.col("text").cast("string").alias("text"))):
        search = contained_items([r["text"] or "" for r in block], containment)
        ids = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = docs.select("doc_id", F.explode(search(F.col("text").cast("string"))).alias("match"))
        found = found.select("doc_id", "match.*").join(F.broadcast(ids), "item")
        found = found.select("doc_id", "item_id", (F.col("shared") / F.col("size")).alias("containment"), F.col("shared").alias("n_shared"), F.col("size").alias("n_shingles"))
        result = found if result is None else result.unionByName(found)
    return result


def without_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents, all columns, that hold no test item."""
    for block in item_blocks(items.select(F.col("text").cast("string").alias("text"))):
        search = contained_items([r["text"] or "" for r in block], containment)
        docs = docs.where(F.size(search(docs["text"].cast("string"))) == 0)
    return docs


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items?"""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
