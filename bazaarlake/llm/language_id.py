"""Language of documents from a bidirectional gated recurrent network over bytes.

A text is read in windows, forwards and backwards. Where both readings meet, the
network gives each language a probability, so every byte of a text gets a label.
The mean over all bytes is the document's probability of each language.

The network is small. It learns from a bounded sample by backpropagation through
time, in one task, and is sent along with the scoring tasks. Arrays hold one
window per column, so that the parts of a gate vector lie together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlake.llm.textbytes import LOWER_ASCII, slices
from bazaarlake.sources.tables import read_table

WINDOW = 96
UNITS = 12

# Training uses at most so many documents a language, so many in all, and so many windows of each.
SAMPLE_DOCUMENTS = 1000
SAMPLE_ROWS = 50_000
SAMPLE_WINDOWS = 4
STEPS, BATCH, RATE = 160, 96, 0.02

UNKNOWN = "und"

HALF = np.float32(0.5)

Network = dict[str, np.ndarray]


def _windows(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Bytes from ``starts`` to ``stops``, one window per column, zeros below."""
    at = starts + np.arange(WINDOW)[:, None]
    return np.where(at < stops, LOWER_ASCII[data[np.minimum(at, len(data) - 1)]], 0).astype(np.intp)


def _squash(x: np.ndarray) -> np.ndarray:
    """Between -1 and 1, with slope (1 - abs(result)) ** 2; many times cheaper than the hyperbolic tangent."""
    scale = np.abs(x)
    scale += np.float32(1)
    return np.divide(x, scale, out=scale)


def _slope(squashed: np.ndarray) -> np.ndarray:
    return (1 - np.abs(squashed)) ** 2


def _step(seen: np.ndarray, own: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state of one direction, and what its gradient needs."""
    recalled = own @ state
    seen[: 2 * UNITS] += recalled[: 2 * UNITS]
    gates = _squash(seen[: 2 * UNITS])
    gates *= HALF
    gates += HALF
    keep, reset = gates[:UNITS], gates[UNITS:]
    new = reset * recalled[2 * UNITS :]
    new += seen[2 * UNITS :]
    new = _squash(new)
    following = state - new
    following *= keep
    following += new
    return following, keep, reset, new, recalled[2 * UNITS :]


def _probabilities(network: Network, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    scores = network["out"][:, :UNITS] @ forward + network["out"][:, UNITS:] @ backward + network["bias"]
    scores = np.exp(scores - scores.max(0))
    return scores / scores.sum(0)


def label_bytes(network: Network, text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Probabilities of each language at each place of all windows, from the last place to the first."""
    state, forward = np.zeros((UNITS, text.shape[1]), np.float32), []
    for codes in text:
        state = _step(np.take(network["in0"], codes, 1, mode="clip"), network["own0"], state)[0]
        forward.append(state)
    state = np.zeros_like(state)
    for place in reversed(range(len(text))):
        state = _step(np.take(network["in1"], text[place], 1, mode="clip"), network["own1"], state)[0]
        yield place, _probabilities(network, forward[place], state)


def new_network(languages: int, seed: int = 5) -> Network:
    random = np.random.default_rng(seed)
    shapes = {"in0": (3 * UNITS, 256), "own0": (3 * UNITS, UNITS), "in1": (3 * UNITS, 256), "own1": (3 * UNITS, UNITS), "out": (languages, 2 * UNITS), "bias": (languages, 1)}
    return {name: (random.normal(0, 0.3, shape) * (name != "bias")).astype(np.float32) for name, shape in shapes.items()}


def gradients(network: Network, text: np.ndarray, language: np.ndarray) -> tuple[float, Network]:
    """Mean cross-entropy over all bytes of the windows, and its gradient by backpropagation through time."""
    length, count = text.shape
    orders = [range(length), range(length - 1, -1, -1)]
    states, kept = [np.zeros((length, UNITS, count), np.float32) for _ in orders], [[], []]
    for way, order in enumerate(orders):
        state = np.zeros((UNITS, count), np.float32)
        for place in order:
            before = state
            state, *gates = _step(np.take(network[f"in{way}"], text[place], 1), network[f"own{way}"], state)
            states[way][place] = state
            kept[way].append((before, *gates))

    both = np.concatenate(states, 1)
    change = np.stack([_probabilities(network, both[t, :UNITS], both[t, UNITS:]) for t in range(length)])
    used = (text > 0).astype(np.float32)
    used /= used.sum()
    windows = np.arange(count)
    loss = -float((np.log(change[:, language, windows] + 1e-9) * used).sum())
    change[:, language, windows] -= 1
    change *= used[:, None]
    found = {"out": np.einsum("tlb,tub->lu", change, both, optimize=True), "bias": change.sum((0, 2))[:, None]}

    for way, order in enumerate(orders):
        own, later = network[f"own{way}"], np.zeros((UNITS, count), np.float32)
        wanted = network["out"][:, way * UNITS : (way + 1) * UNITS].T
        on_seen, on_own = np.zeros((length, 3 * UNITS, count), np.float32), np.zeros_like(own)
        for place, (before, keep, reset, new, recalled) in zip(reversed(order), reversed(kept[way]), strict=True):
            later = later + wanted @ change[place]
            on_new = later * (1 - keep) * _slope(new)
            on_keep = later * (before - new) * _slope(2 * keep - 1) / 2
            on_reset = on_new * recalled * _slope(2 * reset - 1) / 2
            on_seen[place] = np.concatenate([on_keep, on_reset, on_new])
            on_recalled = np.concatenate([on_keep, on_reset, on_new * reset])
            on_own += on_recalled @ before.T
            later = later * keep + own.T @ on_recalled
        found[f"own{way}"] = on_own
        found[f"in{way}"] = np.stack([np.bincount(text.ravel(), on_seen[:, unit].ravel(), 256) for unit in range(3 * UNITS)])
    return loss, found


def fit(text: np.ndarray, language: np.ndarray, languages: int, steps: int = STEPS, seed: int = 5) -> Network:
    """A network trained by Adam on windows and their language numbers.

    Half of the windows of a batch are cut short, so that short texts are learned too.
    """
    random, network = np.random.default_rng(seed), new_network(languages, seed)
    mean, square = ({name: np.zeros_like(w) for name, w in network.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = random.integers(0, text.shape[1], BATCH)
        limit = np.where(random.random(BATCH) < 0.5, WINDOW, random.integers(4, WINDOW, BATCH))
        _, found = gradients(network, np.where(np.arange(WINDOW)[:, None] < limit, text[:, chosen], 0), language[chosen])
        size = np.sqrt(sum(float((g * g).sum()) for g in found.values()))
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, gradient in found.items():
            gradient = gradient / max(size, 1.0)
            mean[name] += 0.1 * (gradient - mean[name])
            square[name] += 0.01 * (gradient * gradient - square[name])
            step_size = rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            network[name] -= (step_size * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return network


def train(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> tuple[list[str], Network]:
    """Languages and a network learned from ``docs`` (doc_id, text, lang).

    Of each language the ``documents`` rows with the smallest hashes are used,
    and a few windows spread over each text. Rows without id, text or language
    teach nothing.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("doc_id is not null and text <> '' and lang is not null")
    keys = docs.select("lang", "doc_id", F.xxhash64("doc_id").alias("draw")).distinct()
    # First within parts of a language, as one language may hold most rows.
    for part in (F.pmod("draw", F.lit(256)), F.lit(0)):
        order = Window.partitionBy("lang", part).orderBy("draw", "doc_id")
        keys = keys.withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents)
    chosen = F.broadcast(keys.orderBy("place", "lang").limit(SAMPLE_ROWS).select("doc_id", "lang"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, names = [], []
        for batch in batches:
            lang = np.array(batch.column(1).to_pylist(), object)
            for row, data, offsets in slices(batch.column(0)):
                spare = np.maximum(np.diff(offsets) - WINDOW, 0)
                for k in range(SAMPLE_WINDOWS):
                    windows.append(_windows(data, offsets[:-1] + spare * k // max(SAMPLE_WINDOWS - 1, 1), offsets[1:]))
                    names.append(lang[row : row + len(spare)])
        if windows:
            languages, number = np.unique(np.concatenate(names).astype(str), return_inverse=True)
            network = fit(np.concatenate(windows, 1), number, len(languages))
            parts = {"languages": "\n".join(languages).encode()} | {name: weights.tobytes() for name, weights in network.items()}
            yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.string()), pa.array(list(parts.values()), pa.binary())], ["name", "part"])

    rows = docs.join(chosen, ["doc_id", "lang"]).select("text", "lang").repartition(1).mapInArrow(learn, "name string, part binary").collect()
    parts = {r["name"]: bytes(r["part"]) for r in rows}
    languages = parts.pop("languages", b"").decode().split("\n") if parts else []
    shapes = new_network(len(languages))
    return languages, {name: np.frombuffer(part, np.float32).reshape(shapes[name].shape) for name, part in parts.items()}


def language_of(languages: list[str], network: Network):
    """A column function: text in, its likeliest language and that language's probability out."""

    @F.arrow_udf("lang string, score double")
    def label(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*languages, UNKNOWN], object)
        for column in columns:
            best, score = np.full(len(column), len(languages)), np.zeros(len(column))
            for row, data, offsets in slices(column) if languages else ():
                size = np.diff(offsets)
                count = -(-size // WINDOW)
                owner = np.repeat(np.arange(len(size)), count)
                if not len(owner):
                    continue
                place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                starts, stops = offsets[owner] + place * WINDOW, offsets[owner + 1]
                total = np.zeros((len(languages), len(owner)), np.float32)
                for at, chances in label_bytes(network, _windows(data, starts, stops)):
                    total += chances * (starts + at < stops)
                pooled = np.stack([np.bincount(owner, t, len(size)) for t in total]) / np.maximum(size, 1)
                found = np.flatnonzero(size)
                best[row + found], score[row + found] = pooled.argmax(0)[found], pooled.max(0)[found]
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))], ["lang", "score"])

    return label


def identify_languages(docs: DataFrame, languages: list[str], network: Network) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    Text that is NULL or has no letter is ``und`` with a score of 0, and so is
    everything if no language was learned. Equal texts get equal results.
    """
    text = F.col("text").cast("string")
    found = docs.select("doc_id", F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("readable"), language_of(languages, network)(text).alias("l"))
    return found.select("doc_id", F.when(F.col("readable"), F.col("l.lang")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("readable"), F.col("l.score")).otherwise(0.0).alias("score"))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which language is each document? A third of the ids, by checksum, is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify_languages(docs, *train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
