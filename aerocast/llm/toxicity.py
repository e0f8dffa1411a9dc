"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

The model learns by follow-the-regularised-leader with a learning rate for each
coordinate.  Its L1 penalty leaves most weights at zero, so the rest is a small
table that every worker can hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.texts import Cut, map_texts, mix, release_memory, slices, text_bytes, word_bounds

#: Features are hashed to so many weights.
BUCKETS = 1 << 20
#: Endings change with grammar, so a word also counts by its beginnings of these lengths.
STEMS = range(3, 9)
#: Labelled texts that a model learns from at most; those with the smallest hashes of their ids.
TRAINING_ROWS = 10_000
PASSES = 3
#: Scores from which a text counts as toxic.
THRESHOLD = 0.3


@dataclass(frozen=True)
class Penalty:
    """Learning rate ``alpha / (beta + root of the squared gradients)``, and the L1 and L2 penalties."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 1.0


def word_features(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, and (word, feature) pairs in order of word: itself and its beginnings.

    Only letters and digits count, in lower case.  A beginning's hash is a sum
    over its bytes and their places, so all of them come from one running sum.
    """
    data, bounds = text_bytes(pc.replace_substring_regex(pc.utf8_lower(words.cast(pa.string())), r"[^\pL\pN]+", ""))
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix((data + 256 * (place + 1)).astype(np.uint64)))])
    starts = running[bounds[:-1]]
    hashes = mix(running[bounds[1:]] - starts)
    letters = np.flatnonzero((data & 0xC0) != 0x80)  # where characters begin
    first = np.searchsorted(letters, bounds)
    owners, found = [np.arange(len(words))], [mix(hashes + np.uint64(1))]
    for k in STEMS:
        longer = np.flatnonzero(np.diff(first) > k)
        owners.append(longer)
        found.append(mix(running[letters[first[longer] + k]] - starts[longer] + np.uint64(2)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return hashes, owner[order], np.concatenate(found)[order]


def text_features(texts: pa.StringArray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once, in order of text; with ``weights`` only features whose weight isn't zero."""
    cut = Cut(texts, word_bounds)
    if not len(cut.codes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = np.repeat(np.arange(len(texts)), cut.sizes)
    bucket = lambda x: (x % np.uint64(BUCKETS)).astype(np.int64)
    hashes, owner, own = word_features(cut.distinct)
    own = bucket(own)
    if weights is not None:
        used = weights[own] != 0
        own, owner = own[used], owner[used]
    sizes = np.bincount(owner, minlength=len(hashes))
    taken = sizes[cut.codes]
    at = np.repeat((np.cumsum(sizes) - sizes)[cut.codes] - (np.cumsum(taken) - taken), taken) + np.arange(taken.sum())
    found = [np.repeat(places, taken) * BUCKETS + own[at]]
    for gap in (1, 2):  # neighbours, and words with one word between them
        a, b = cut.codes[:-gap], cut.codes[gap:]
        inside = places[:-gap] == places[gap:]
        joined = bucket(mix(hashes[a] * np.uint64(2 * gap + 1) + hashes[b]))
        if weights is not None:
            inside &= weights[joined] != 0
        found.append(places[:-gap][inside] * BUCKETS + joined[inside])
    pairs = np.sort(np.concatenate(found))
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], BUCKETS)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def learn(examples: list[tuple[np.ndarray, int]], penalty: Penalty, passes: int = PASSES) -> np.ndarray:
    """Weights of all buckets and, last, the intercept, from (features, label) pairs in the given order."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    l1 = np.full(BUCKETS + 1, penalty.l1)
    l1[-1] = 0

    def weight(i):
        short = np.sign(z[i]) * l1[i] - z[i]
        return np.where(np.abs(z[i]) <= l1[i], 0, short / ((penalty.beta + np.sqrt(n[i])) / penalty.alpha + penalty.l2))

    for _ in range(passes):
        for features, label in examples:
            i = np.append(features, BUCKETS)
            w = weight(i)
            slope = sigmoid(w.sum()) - label
            z[i] += slope - (np.sqrt(n[i] + slope ** 2) - np.sqrt(n[i])) / penalty.alpha * w
            n[i] += slope ** 2
    return weight(np.arange(BUCKETS + 1))


def fit_toxicity(rows: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                 label: str = "toxic", limit: int = TRAINING_ROWS, penalty: Penalty = Penalty()) -> dict[int, float]:
    """Non-zero weights by bucket (the intercept at BUCKETS), learnt in one task from at most ``limit`` labelled texts.

    An id with several labels takes the largest; null labels and ids are left
    out.  Without labelled texts all weights are zero.
    """
    marked = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("marked")).agg(F.max(label).cast("int").alias("mark"))
              .orderBy(F.xxhash64("marked"), "marked").limit(limit))
    texts = rows.select(F.col(id_column).alias("id"), F.col(text).alias("t")).join(
        F.broadcast(marked), F.col("id") == F.col("marked")).select(F.coalesce("t", F.lit("")).alias("t"), "mark", "id")

    def run(batches):
        examples = []
        for batch in batches:
            for piece in slices(batch):
                places, features = text_features(piece.column(0))
                each = np.split(features.astype(np.int32), np.searchsorted(places, np.arange(1, len(piece))))
                examples += zip(each, piece.column(1).to_pylist())
            release_memory()
        found = learn(examples, penalty)
        kept = np.flatnonzero(found)
        examples.clear()
        release_memory()
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(found[kept])], names=["bucket", "weight"])

    ordered = texts.repartition(1).sortWithinPartitions(F.xxhash64("id", F.lit(1)), "t")
    return {r.bucket: r.weight for r in ordered.mapInArrow(run, "bucket long, weight double").collect()}


def score_toxicity(rows: DataFrame, weights: dict[int, float], keep: list[str], text: str = "text",
                   score: str = "score") -> DataFrame:
    """Columns ``keep`` and the ``score`` (0 to 1) of every row's whole text.

    Each feature counts once in a text.  Null and empty texts get the score of
    the intercept alone; repeated rows stay.
    """
    table = rows.sparkSession.sparkContext.broadcast(
        (np.array(list(weights), np.int64), np.array(list(weights.values()), np.float64)))

    def work(texts: pa.StringArray) -> dict:
        dense = np.zeros(BUCKETS + 1)
        dense[table.value[0]] = table.value[1]
        places, features = text_features(texts, dense[:-1])
        return {score: sigmoid(dense[-1] + np.bincount(places, dense[features], len(texts)))}

    return map_texts(rows, text, keep, work, f"{score} double")
