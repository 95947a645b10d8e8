"""Near-duplicate documents by a join on MinHash signature coordinates.

A document's signature is the set of its (coordinate, value) pairs. Documents
that agree on at least ``MATCHES`` of ``COORDINATES`` pairs are candidates. The
join counts no more collisions than it must: if each document lists its pairs
from rare to common, two such documents share one of their first
``COORDINATES - MATCHES + 1``. Only these are posted; common values are skipped.

Most of a group of copies meets through one member of each posting list, so
documents are first compared with that one alone. Whatever shares a list but is
not connected after that is compared in full: pair by pair in short lists, in
tiles of bounded size in crowded ones. A tile returns links that span its
groups, never its pairs. Every link is confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from bazaarlake.llm.textbytes import LOWER_ASCII, NON_SPACE, RangeHasher, mix, shingles, slices, words
from bazaarlake.operators.graph import connected_components
from bazaarlake.sources.tables import ensure_checkpoint_dir, read_table

SHINGLE_WORDS = 5
PERCENT = 80

COORDINATES = 32
LOAD_BITS = 18

# Up to so many documents are picked out where the texts are read, about 20 MB
# of ids and keys; for more, texts and ids are shuffled.
PICKED_IN_PLACE = 300_000

# Rows sent to a Python worker at once; a row may hold two whole texts.
BATCH_ROWS = 1000

# A posting list with more members than this is compared in tiles. A tile joins
# two parts of a list, each of about so many members and shingles at most.
SHORT_LIST = 64
PART_MEMBERS = 512
PART_SHINGLES = 1 << 20

# A text that more documents are compared with is sent out once per so many.
COMPARED_AT_ONCE = 256

SKETCH = "set_key binary, n_shingles int, signature binary"


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started within send at most ``rows`` rows to a Python worker at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def required_matches(percent: int) -> int:
    """Equal coordinates that a pair at the similarity threshold falls short of once in 100,000 times or less."""
    share, missed, chance = percent / 100, 0.0, (1 - percent / 100) ** COORDINATES
    for matches in range(COORDINATES):
        missed += chance
        if missed > 1e-5:
            return max(matches, 1)
        chance *= (COORDINATES - matches) / (matches + 1) * share / (1 - share)
    return COORDINATES


def shingle_sets(hasher: RangeHasher, column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    for _, data, offsets in slices(column):
        lowered = LOWER_ASCII[data]
        starts, ends, first = words(lowered, offsets, NON_SPACE)
        found, bounds = shingles(hasher.ranges(hasher.prefix(lowered), starts, ends), first, size)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own = np.sort(found[a:b])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _set_key(own: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return np.array([own.sum(), mix(own).sum()], np.uint64).tobytes()


def sketches(size: int):
    """A column function: text in, ``SKETCH`` of its shingle set out."""

    @F.arrow_udf(SKETCH)
    def sketch(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = RangeHasher(23)
        factors = np.random.default_rng(29).integers(0, 1 << 32, (2, COORDINATES), dtype=np.uint32)
        factors[0] |= 1
        for column in columns:
            keys, counts, signatures = [], [], []
            for own in shingle_sets(hasher, column, size):
                counts.append(len(own))
                keys.append(_set_key(own))
                low = (own >> np.uint64(32)).astype(np.uint32)
                signature = [((low ^ x) * f).min() for f, x in factors.T] if len(own) else []
                signatures.append(np.array(signature, np.uint32).tobytes())
            yield pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(counts, pa.int32()), pa.array(signatures, pa.binary())], ["set_key", "n_shingles", "signature"])

    return sketch


def _tokens(column: pa.Array) -> np.ndarray:
    """One row per signature, one 64-bit token per (coordinate, value)."""
    signatures = np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return mix(signatures.astype(np.uint64) + (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)))


def token_load(sets: DataFrame) -> np.ndarray:
    """How common signature values are: log2 of the documents in each of a fixed number of buckets of values."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = np.zeros(1 << LOAD_BITS, np.int64)
        for batch in batches:
            if batch.num_rows:
                load += np.bincount((_tokens(batch.column(0)) >> np.uint64(64 - LOAD_BITS)).astype(np.int64).ravel(), minlength=len(load))
        # Only values far more common than others matter, however much a task has read.
        at = np.flatnonzero(load > 8 + 4 * load.mean())
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(load[at])], ["bucket", "n"])

    found = sets.select("signature").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    load = np.zeros(1 << LOAD_BITS, np.uint8)
    load[found["bucket"]] = np.log2(found["n"]).astype(np.uint8)
    return load


def postings(load: np.ndarray, posted: int):
    """A column function: signature in, its ``posted`` rarest tokens out."""

    @F.arrow_udf("array<bigint>")
    def rarest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            tokens = _tokens(column)
            # Load first, then the token itself: one order for all documents.
            order = (tokens >> np.uint64(6)) | (load[(tokens >> np.uint64(64 - LOAD_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(58))
            chosen = np.take_along_axis(tokens, np.argsort(order, axis=1)[:, :posted], 1)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(tokens) + 1, dtype=np.int32) * posted), pa.array(chosen.ravel().view(np.int64)))

    return rarest


@F.arrow_udf(IntegerType())
def equal_coordinates(left: pa.Array, right: pa.Array) -> pa.Array:
    """In how many coordinates two signatures agree."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, COORDINATES) for x in (left, right))
    return pa.array((a == b).sum(1).astype(np.int32))


def similar_texts(size: int, percent: int):
    """A column function: whether the whole shingle sets of two texts are similar enough."""

    @F.arrow_udf(BooleanType())
    def similar(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = RangeHasher(23)
        for left, right in columns:
            # Neighbouring rows are mostly compared with the same text.
            right = right.dictionary_encode()
            others, found = list(shingle_sets(hasher, right.dictionary, size)), []
            for own, at in zip(shingle_sets(hasher, left, size), right.indices.to_pylist(), strict=True):
                both = np.sort(np.concatenate([own, others[at]]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                found.append(100 * shared >= percent * (len(both) - shared))
            yield pa.array(found, pa.bool_())

    return similar


def texts_of(keys: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """set_key and text: one text for each of the set keys."""
    readers = sets.join(keys.distinct(), "set_key").select("set_key", "reader.*").checkpoint()
    if readers.count() <= PICKED_IN_PLACE:
        readers = F.broadcast(readers)
    texts = docs.withColumn("text_key", F.xxhash64("text")).join(readers, ["doc_id", "text_key"])
    return texts.select("set_key", "text").dropDuplicates(["set_key"])


def confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the (a, b) pairs of set keys whose whole sets are similar enough."""
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("set_key")), sets, docs)
    left, right = (texts.select(F.col("set_key").alias(k), F.col("text").alias(f"{k}_text")) for k in "ab")
    busy = pairs.groupBy("b").agg(F.ceil(F.count("*") / COMPARED_AT_ONCE).cast("int").alias("slots")).where("slots > 1")
    slots = F.coalesce("slots", F.lit(1))
    pairs = pairs.join(busy, "b", "left").select("a", "b", F.pmod(F.xxhash64("a"), slots).cast("int").alias("slot"))
    right = right.join(busy, "b", "left").select("b", "b_text", F.explode(F.sequence(F.lit(0), slots - 1)).alias("slot"))
    both = pairs.join(left, "a").join(right, ["b", "slot"])
    return both.where(similar_texts(size, percent)("a_text", "b_text")).select("a", "b")


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().dictionary_encode().indices.to_numpy()


def tile_pairs(table: pa.Table, percent: int, matches: int) -> np.ndarray:
    """Which members of a tile to compare, as an upper triangle.

    They are in different components, have similar signatures and do not meet
    in the tiles of a smaller token.
    """
    n, part, component = table["n"].to_numpy(), table["part"].to_numpy(), _codes(table["component"])
    pairs = (100 * np.minimum.outer(n, n) >= percent * np.maximum.outer(n, n)) & (component[:, None] != component)
    if table["i"][0].as_py() != table["j"][0].as_py():
        pairs &= part[:, None] != part
    equal = np.zeros(pairs.shape, np.uint8)
    for values in np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES).T:
        equal += values[:, None] == values
    pairs &= equal >= matches
    lists = table["tokens"].combine_chunks()
    tokens, rows = lists.flatten().to_numpy(), np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
    smaller = tokens < table["token"][0].as_py()
    kinds, at = np.unique(tokens[smaller], return_inverse=True)
    posted = np.zeros((len(n), len(kinds)), np.float32)
    posted[rows[smaller], at] = 1
    return np.triu(pairs & (posted @ posted.T == 0), 1)


def tile_links(table: pa.Table, size: int, percent: int, matches: int) -> pa.Table:
    """Links (a, b) that connect what is similar enough within a tile, at most one per member."""
    pairs, label = tile_pairs(table, percent, matches), _codes(table["component"]).copy()
    own = list(shingle_sets(RangeHasher(23), table["text"], size))
    sizes = np.array([len(x) for x in own])
    kinds, codes = np.unique(np.concatenate(own), return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    held, links = np.zeros(len(kinds), np.uint8), []
    for a in np.flatnonzero(pairs.any(1)):
        others = np.flatnonzero(pairs[a] & (label != label[a]))
        if not len(others):
            continue
        held[own[a]] = 1
        starts = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat(held[np.concatenate([own[b] for b in others])], starts, dtype=np.int64)
        held[own[a]] = 0
        linked = others[100 * shared >= percent * (sizes[a] + sizes[others] - shared)]
        joined, one = np.unique(label[linked], return_index=True)
        links += [(a, b) for b in linked[one]]
        label[np.isin(label, joined)] = label[a]
    keys = table["set_key"].to_pylist()
    return pa.table({k: pa.array([keys[link[side]] for link in links], pa.binary()) for side, k in enumerate("ab")})


def crowded_links(crowded: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int, matches: int) -> DataFrame:
    """Links between the components of each crowded posting list (token, set_key, component, parts)."""
    members = crowded.groupBy("set_key").agg(F.first("component").alias("component"), F.collect_list("token").alias("tokens"))
    members = members.join(sets.select("set_key", "n", "signature"), "set_key")
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    tiles = crowded.select("token", "set_key", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    tiles = tiles.select("token", "set_key", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")).join(members, "set_key")

    def compared(table: pa.Table) -> pa.Table:
        pairs = tile_pairs(table, percent, matches)
        return table.filter(pa.array(pairs.any(0) | pairs.any(1)))

    # Texts are sent only to the tiles in which they are compared.
    met = tiles.groupBy("token", "i", "j").applyInArrow(compared, tiles.schema).checkpoint()
    whole = met.join(texts_of(met.select("set_key"), sets, docs), "set_key")
    return whole.groupBy("token", "i", "j").applyInArrow(lambda table: tile_links(table, size, percent, matches), "a binary, b binary")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more; fewer words make one shingle. Texts
    without words, and NULL, are linked with nothing. component_id is the
    smallest doc_id that links reach; kept marks the rows that have it, so a
    repeated row is marked as often as it occurs. A row without an id is only
    compared with equal sets, and is kept if there is none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    with arrow_batches(docs.sparkSession, BATCH_ROWS):
        return _groups(docs, size, percent)


def _groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    prints = docs.select("doc_id", F.xxhash64("text").alias("text_key"), sketches(size)("text").alias("s")).select("doc_id", "text_key", "s.*").checkpoint()

    # Below this size no two different sets are similar enough.
    smallest = percent // (100 - percent) if percent < 100 else 1 << 31
    sets = prints.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("reader"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")
    ).checkpoint()
    matches = required_matches(percent)
    large = sets.where(F.col("n") >= smallest)
    rarest = postings(token_load(large), COORDINATES - matches + 1)
    posted = large.select("set_key", "n", "signature", F.explode(rarest("signature")).alias("token"))
    shared = posted.groupBy("token").agg(F.count("*").alias("m"), F.min("set_key").alias("pivot")).where("m > 1").select("token", "pivot")
    posted = posted.select("token", "set_key", "n").join(shared, "token").checkpoint()

    # Of the members it meets, each set is compared with the one it collides with most.
    meets = posted.where("set_key <> pivot").groupBy("set_key", "pivot").agg(F.count("*").alias("hits"))
    best = meets.groupBy(F.col("set_key").alias("a")).agg(F.max(F.struct("hits", "pivot")).alias("m")).select("a", F.col("m.pivot").alias("b"))
    signed = large.select("set_key", "n", "signature")

    def similar(pairs: DataFrame) -> DataFrame:
        for k in "ab":
            pairs = pairs.join(signed.select(F.col("set_key").alias(k), F.col("n").alias(f"{k}_n"), F.col("signature").alias(f"{k}_s")), k)
        pairs = pairs.where(100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
        return pairs.where(equal_coordinates("a_s", "b_s") >= matches).select("a", "b").checkpoint()

    links = confirmed(similar(best), sets, docs, size, percent).checkpoint()
    groups = connected_components(links, "a", "b").checkpoint()

    # What shares a posting list but no group yet is compared in full.
    labelled = posted.select("token", "set_key", "n").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    labelled = labelled.select("token", "set_key", "n", F.coalesce("component", "set_key").alias("component"))
    parts = F.ceil(F.greatest(F.count("*") / PART_MEMBERS, F.sum("n") / PART_SHINGLES)).cast("int")
    mixed = labelled.groupBy("token").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.when(F.count("*") > SHORT_LIST, parts).alias("parts")
    ).where("x <> y").select("token", "parts")
    rest = labelled.drop("n").join(mixed, "token").checkpoint()
    short = rest.where("parts is null").drop("parts")
    other = short.select("token", F.col("set_key").alias("b"), F.col("component").alias("other"))
    across = short.withColumnRenamed("set_key", "a").join(other, "token").where("component <> other and a < b").select("a", "b").distinct()
    more = confirmed(similar(across), sets, docs, size, percent)
    crowded = crowded_links(rest.where("parts is not null"), sets, docs, size, percent, matches)
    groups = connected_components(links.union(more).union(crowded), "a", "b")

    linked = sets.select("set_key", "reader.doc_id").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    linked = linked.select("set_key", "doc_id", F.coalesce("component", "set_key").alias("component")).checkpoint()
    smallest_id = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = linked.join(smallest_id, "component").select("set_key", "component_id")
    found = prints.join(of_set, "set_key", "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return found.select("doc_id", F.col("n_shingles").cast("bigint").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share 85% of their three-word shingles, directly or through others?"""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), size=3, percent=85)
