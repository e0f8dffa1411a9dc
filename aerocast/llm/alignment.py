"""Which tokens of one tokenizer stand for which of another.

Both tokenizers cut the same bytes, so their tokens meet wherever both end.
The sorted ends of the two are merged in pieces of equal work: a binary search
along each diagonal of the merge finds where a piece begins in either list, so
pieces need nothing from each other, however long a text is.  Every piece
gives the ends that both lists share in it.  Tokens between two shared ends are a
group, whichever pieces they lie in, and all pairs of a group are links.

Texts are encoded once and their ids stored.  A first pass over the ids counts in how
many texts each pair of ids is linked; a second one adds the counts up for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.texts import lists, map_texts, release_memory, with_rare
from aerocast.llm.tokenization import byte_characters, text_ids, token_bytes, tokenizer
from aerocast.session import materialise

#: Ends that one piece of the merge takes from both lists together.
PIECE = 1 << 17
#: Links that may be listed at once; a larger group is counted by distinct ids.
LISTED = 1 << 12
#: Most frequent pairs that every worker holds (24 bytes each).
COMMON = 500_000
#: Ids of one tokenizer that are aligned at once; a longer text is aligned alone.
ALIGNED = 250_000
#: Pairs that a task gathers before it adds up their texts.
HELD = 2_000_000


@lru_cache(maxsize=4)
def byte_level(path: str) -> pa.BinaryArray:
    """Bytes of each token of a byte-level tokenizer, by id."""
    of = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = tokenizer(path).get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(of[c] for c in token)
    return pa.array(tokens, pa.binary())


@lru_cache(maxsize=4)
def piece_model(path: str) -> tuple:
    """A sentencepiece model, and the bytes of each of its pieces by id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(len(model))]
    return model, pa.array([bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode()
                            for i, n in enumerate(names)], pa.binary())


def encode_both(texts: pa.StringArray, first: str, second: str) -> dict:
    """Ids ``a`` and ``b`` of each text; none for empty texts and those that the second tokenizer changes."""
    model, table = piece_model(second)
    whole = pc.binary_join_element_wise("", texts, " ")  # both tokenizers read a space before the text
    found = model.encode(texts.to_pylist(), num_threads=1)
    b = lists(np.fromiter((i for ids in found for i in ids), np.int32), list(map(len, found)))
    same = pc.and_(pc.equal(token_bytes(b, table), whole.cast(pa.binary())), pc.greater(pc.binary_length(texts), 0))
    none = pa.scalar([], pa.list_(pa.int32()))
    return {"a": pc.if_else(same, text_ids(whole, first), none), "b": pc.if_else(same, b, none)}


def diagonal(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[int, int]:
    """How many ends of ``a`` and ``b`` are among the first ``steps`` of their merge; equal ends stay together."""
    low, high = max(0, steps - len(b)), min(steps, len(a))
    while low < high:
        i = (low + high) // 2
        if a[i] <= b[steps - i - 1]:
            low = i + 1
        else:
            high = i
    i, j = low, steps - low
    return i, j + int(0 < i and j < len(b) and a[i - 1] == b[j])


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ends that both rising lists have, found piece by piece."""
    bounds = [diagonal(a, b, steps) for steps in range(0, len(a) + len(b), PIECE)] + [(len(a), len(b))]
    found = [(np.zeros(0, np.int64),) * 2]
    for (i, j), (i_end, j_end) in zip(bounds, bounds[1:]):
        x, y = a[i:i_end], b[j:j_end]
        if len(x) and len(y):
            first, last = min(x[0], y[0]), max(x[-1], y[-1])
            ends = np.zeros((2, last - first + 1), bool)
            ends[0, x - first], ends[1, y - first] = True, True
            found.append((np.flatnonzero(ends[1, x - first]) + i, np.flatnonzero(ends[0, y - first]) + j))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


class Alignment:
    """Groups and links of a batch of texts, given by the ids of both tokenizers.

    Group g has the tokens ``a_from[g]`` to ``a_to[g]`` (exclusive) of all ids in order, likewise for b, and
    belongs to text ``text_of[g]``.  Linked pairs of ids are coded as a * ``width`` + b: ``pairs`` has each once;
    ``codes``, ``places`` (the text) and ``times`` describe all links in the order of texts.
    """

    def __init__(self, a: pa.ListArray, b: pa.ListArray, first: str, second: str):
        size_a, size_b = pc.binary_length(byte_level(first)).to_numpy(), pc.binary_length(piece_model(second)[1]).to_numpy()
        self.width = len(size_b)
        self.a, self.b = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in (a, b))
        self.n_a, self.n_b = (x.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for x in (a, b))
        at_a, at_b = shared_ends(np.cumsum(size_a[self.a], dtype=np.int64), np.cumsum(size_b[self.b], dtype=np.int64))
        self.a_to, self.b_to = at_a + 1, at_b + 1  # a text ends where both end, so no group leaves its text
        self.a_from, self.b_from = (np.concatenate([[0], x])[:-1] for x in (self.a_to, self.b_to))
        self.text_of = np.searchsorted(np.cumsum(self.n_a), at_a, "right")
        p, q = self.a_to - self.a_from, self.b_to - self.b_from
        self.links = p * q

        # Pairs of all groups that are small enough to list, then those of the others by distinct ids.
        small = np.where(self.links <= LISTED, self.links, 0)
        group = np.repeat(np.arange(len(small)), small)
        down, across = np.divmod(np.arange(len(group)) - (np.cumsum(small) - small)[group], q[group])
        pairs, times = self.a[self.a_from[group] + down] * self.width + self.b[self.b_from[group] + across], np.ones(len(group), np.int64)
        places = self.text_of[group]
        for g in np.flatnonzero(self.links > LISTED):
            x, n_x = np.unique(self.a[self.a_from[g]:self.a_to[g]], return_counts=True)
            y, n_y = np.unique(self.b[self.b_from[g]:self.b_to[g]], return_counts=True)
            at = np.searchsorted(places, self.text_of[g])
            pairs = np.insert(pairs, at, np.add.outer(x * self.width, y).ravel())
            times = np.insert(times, at, np.outer(n_x, n_y).ravel())
            places = np.insert(places, at, np.full(len(x) * len(y), self.text_of[g]))
        self.pairs, self.codes = np.unique(pairs, return_inverse=True)
        self.places, self.times = places, times

    def texts_with(self) -> np.ndarray:
        """How many texts have each of ``pairs``."""
        order = np.argsort(self.codes, kind="stable")  # places rise within each code
        codes, places = self.codes[order], self.places[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (places[1:] != places[:-1])
        return np.bincount(codes[new], minlength=len(self.pairs))

    def per_text(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Sums of whole numbers for each text, given in the order of texts."""
        sums = np.concatenate([[0], np.cumsum(values)])
        ends = np.searchsorted(places, np.arange(len(self.n_a) + 1))
        return sums[ends[1:]] - sums[ends[:-1]]

    def written(self) -> pa.Array:
        """The groups of each text, as ``ids|ids`` joined by ``;``."""
        def joined(ids: np.ndarray, begins: np.ndarray) -> pa.Array:
            names = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
            ends = np.append(begins, len(ids)).astype(np.int32)
            return pc.binary_join(pa.ListArray.from_arrays(ends, names.take(pa.array(ids))), ",")

        groups = pc.binary_join_element_wise(joined(self.a, self.a_from), joined(self.b, self.b_from), "|")
        return pc.binary_join(lists(groups, np.bincount(self.text_of, minlength=len(self.n_a))), ";")


def portions(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that its id lists in ``column`` have about ``ALIGNED`` ids in each part."""
    part = np.cumsum(batch.column(column).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)) // ALIGNED
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
    for begin, end in zip(starts, starts[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)
    release_memory()


def pair_counts(encoded: DataFrame, first: str, second: str) -> DataFrame:
    """Every linked pair of ids (``pair``), the ``count`` of rows that have it, and whether that is its first id's highest (``best``)."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def added() -> tuple[np.ndarray, np.ndarray]:
            pairs, at = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            return pairs, np.bincount(at, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64)

        def passed_on(pairs: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(count)], ["pair", "count"])

        for part in (part for batch in batches for part in portions(batch, 0)):
            found = Alignment(*part.columns, first, second)
            held.append((found.pairs, found.texts_with()))
            if sum(len(p) for p, _ in held) > HELD:
                held = [added()]
                if len(held[0][0]) > HELD // 2:
                    yield passed_on(*held.pop())
        if held:
            yield passed_on(*added())

    width = len(piece_model(second)[1])
    counts = encoded.select("a", "b").mapInArrow(gather, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    return counts.select("pair", "count", (F.col("count") == highest).cast("long").alias("best"))


def align_tokenizers(rows: DataFrame, first: str, second: str, keep: list[str], text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers stand for each other in every whole text; one row per input row with the columns ``keep``.

    ``first`` is a byte-level ``.json`` file, which reads a space and the text;
    ``second`` a sentencepiece model, which adds that space itself.
    ``groups`` lists ``ids|ids`` of each group in order, ``;``-joined.  Links are all pairs of tokens
    of a group; a pair of ids counts the rows that have it linked.  ``n_best``
    counts links whose pair counts as high as any of its first id; ``count_sum`` adds up the counts of all links.

    A text that is null, empty or changed by the second tokenizer has zeros and no groups.
    Repeated rows stay and count each; other columns are ignored.
    """
    spark = rows.sparkSession
    inner = ["row", *[f"keep{i}" for i in range(len(keep))]]
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), *[F.col(k).alias(n) for k, n in zip(keep, inner[1:])], F.col(text).alias("whole"))
    encoded = materialise(spark, map_texts(numbered, "whole", inner, lambda texts: encode_both(texts, first, second), "a array<int>, b array<int>"), "ids")
    counts = materialise(spark, pair_counts(encoded, first, second), "pairs")
    common = counts.orderBy(F.desc("count"), "pair").limit(COMMON).toArrow().sort_by("pair")
    held = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "count", "best")])
    results = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, best = held.value
        for part in (part for batch in batches for part in portions(batch, len(inner))):
            found = Alignment(*part.columns[-2:], first, second)
            at = np.searchsorted(pairs, found.pairs)
            there = np.append(pairs, -1)[at] == found.pairs
            sums = [found.per_text(np.where(there, np.append(v, 0)[at], 0)[found.codes] * found.times, found.places) for v in (best, count)]
            rare = ~there[found.codes]
            rest = pa.StructArray.from_arrays([pa.array(found.pairs[found.codes[rare]]), pa.array(found.times[rare])], ["pair", "n"])
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-2], *map(pa.array, (found.n_a, found.n_b, np.bincount(found.text_of, minlength=len(part)),
                                                      found.per_text(found.links, found.text_of), *sums)),
                 found.written(), lists(rest, np.bincount(found.places[rare], minlength=len(part)))], [*inner, *results, "groups", "rest"])

    schema = ", ".join([*(f"{n} {encoded.schema[n].dataType.simpleString()}" for n in inner), *(f"{c} long" for c in results),
                        "groups string, rest array<struct<pair: long, n: long>>"])
    made = encoded.select(*inner, "a", "b").mapInArrow(measure, schema)
    if counts.count() > COMMON:
        made = with_rare(materialise(spark, made, "aligned"), counts, "pair", {"n_best": "best", "count_sum": "count"})
    return made.select(*[F.col(n).alias(k) for n, k in zip(inner[1:], keep)], *results, "groups")
