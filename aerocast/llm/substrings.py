"""Substring dedup by recompression: passages that an earlier text has are cut from later ones.

Rounds name runs of equal symbols and then pairs of neighbours.  A name is a
hash of what it stands for, so equal passages get equal names inside, wherever
they stand and on whichever machine.  Each window of words takes the smallest
name that nothing outside the window can change.  Only windows whose name more
than one text has are then compared as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerocast.llm.texts import Cut, lists, map_texts, mix, small_side, word_bounds
from aerocast.session import materialise

#: Words that a passage has at least to count as repeated.
WINDOW = 50
ROUNDS = 3


def pair(a: np.ndarray, b: np.ndarray, salt: int = 0) -> np.ndarray:
    """Names of pairs."""
    return mix(mix(a + np.uint64(2 * salt + 1)) * np.uint64(3) + b)


def spans_of(words: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """Names of the ``length`` words from each place on, by naming pairs of halves."""
    size, names, made, done = 1, words, None, 0
    while True:
        if length & size:
            made = names if made is None else pair(made[:max(0, len(names) - done)], names[done:], salt)
            done += size
        if done == length:
            return made
        names, size = pair(names[:-size], names[size:], salt), 2 * size


def recompress(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after all rounds: names, and the words [low, high) that decided each of them.

    The end of a text counts as a word outside it, so what depends on it never
    lies inside a window.
    """
    names, low, high = words, np.arange(len(words)), np.arange(1, len(words) + 1)

    def neighbours(first, last):
        """Where the symbol before ``first`` begins to matter, and the one after ``last`` ends to."""
        before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(names) - 1)
        return (np.where((first > 0) & (text[before] == text[first]), low[before], low[first] - 1),
                np.where((last + 1 < len(names)) & (text[after] == text[last]), high[after], high[last] + 1))

    for turn in range(ROUNDS):
        # Runs: how long one is depends on both neighbours.
        first = np.flatnonzero(np.insert((names[1:] != names[:-1]) | (text[1:] != text[:-1]), 0, True))
        count = np.diff(np.append(first, len(names)))
        low, high = neighbours(first, first + count - 1)
        names = np.where(count > 1, pair(names[first], count.astype(np.uint64)), names[first])
        text = text[first]
        # Pairs: a bit of its name puts each symbol on the left or the right side of pairs.
        right = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        opens = np.append(~right[:-1] & right[1:] & (text[:-1] == text[1:]), False)
        closes = np.insert(opens[:-1], 0, False)
        every = np.arange(len(names))
        wide_low, wide_high = neighbours(every, every)
        new_low = np.where(right & ~closes, wide_low, low)
        new_high = np.where(~right & ~opens, wide_high, high)
        at = np.flatnonzero(~closes)
        joined = opens[at]
        after = np.minimum(at + 1, len(names) - 1)
        names = np.where(joined, pair(names[at], names[after]), names[at])
        low, high, text = new_low[at], np.where(joined, new_high[after], new_high[at]), text[at]
    return names, low, high


class Windows:
    """All windows of a batch of texts: their starts, their texts, and the name by which each looks for its like."""

    def __init__(self, texts: pa.StringArray, length: int):
        cut = Cut(texts, word_bounds)
        distinct = np.array([xxh64_intdigest(w) for w in cut.distinct.to_pylist()], np.uint64)
        self.words = distinct[cut.codes] if len(distinct) else distinct
        self.text = np.repeat(np.arange(len(texts)), cut.sizes)
        self.first = np.cumsum(cut.sizes) - cut.sizes
        n = len(self.words) - length + 1
        self.starts = np.flatnonzero(self.text[:max(n, 0)] == self.text[length - 1:]) if n > 0 else np.empty(0, np.int64)
        self.names = self._names(length) if len(self.starts) else np.empty(0, np.uint64)

    def _names(self, length: int) -> np.ndarray:
        symbols, low, high = recompress(self.words, self.text)
        # A symbol with the words that decided it is rarer than the symbol alone.
        eight = spans_of(self.words, 8)
        end = len(eight) - 1
        keys = pair(pair(symbols, eight[np.clip(low, 0, end)]), eight[np.clip(high - 8, 0, end)])
        # Symbols decided inside the window [p, p + length) are those from a to b.
        a = np.searchsorted(low, self.starts)
        b = np.searchsorted(high, self.starts + length, "right")
        whole = spans_of(self.words, length)[self.starts]
        names, size, smallest = whole, 1, keys  # a window without any such symbol stands for itself
        while True:
            fits = b - a >= size
            if not fits.any():
                return names
            one = fits & (b - a < 2 * size)
            names = np.where(one, np.minimum(smallest[np.minimum(a, len(smallest) - 1)],
                                             smallest[np.clip(b - size, 0, len(smallest) - 1)]), names)
            if len(smallest) <= size:
                return names
            smallest, size = np.minimum(smallest[:-size], smallest[size:]), 2 * size


def repeated_passages(rows: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = WINDOW) -> DataFrame:
    """Words of each text that a window covers which also starts in a text with a smaller id.

    Returns (``id``, ``copy``, ``ranges``) for texts with such words: a hash of
    the text, and ranges of word numbers from 0, end exclusive, in order.
    Windows are judged on the input.  Texts with a null id or without words
    neither lose nor cause anything; rows of one id never repeat each other.
    """
    spark = rows.sparkSession
    texts = rows.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("t")).where("id is not null").withColumns(
        {"copy": F.xxhash64("t"), "check": F.xxhash64("t", F.lit(1))})

    def names(batch: pa.StringArray) -> dict:
        found = Windows(batch, length)
        owner = found.text[found.starts]
        order = np.lexsort((found.names, owner))
        key, owner = found.names[order], owner[order]
        new = np.insert((key[1:] != key[:-1]) | (owner[1:] != owner[:-1]), 0, True)[:len(key)]
        return {"n_words": np.bincount(found.text, minlength=len(batch)).astype(np.int64),
                "names": lists(key[new].view(np.int64), np.bincount(owner[new], minlength=len(batch)))}

    named = materialise(spark, map_texts(texts, "t", ["id", "copy", "check"], names, "n_words long, names array<long>")
                        .where(F.col("n_words") >= length), "passages")
    # Of equal texts only the first is searched; the others are repeats as a whole.
    firsts = named.groupBy("copy", "check").agg(F.min("id").alias("first"))
    marked = named.join(firsts, ["copy", "check"])
    copies = marked.where("id > first").select("id", "copy", F.array(F.struct(
        F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"))).alias("ranges")).distinct()
    owned = marked.where("id = first").select("id", "copy", F.explode("names").alias("name"))
    shared = owned.groupBy("name").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("name")
    wanted = materialise(spark, owned.join(shared, "name").groupBy("id", "copy").agg(F.collect_set("name").alias("names")), "wanted")

    def windows(batch: pa.StringArray, keys: pa.ListArray) -> dict:
        found = Windows(batch, length)
        owner = found.text[found.starts]
        keep = np.zeros(len(owner), bool)
        edge = np.searchsorted(owner, np.arange(len(batch) + 1))
        for i, (a, b) in enumerate(zip(edge, edge[1:])):
            keep[a:b] = np.isin(found.names[a:b], keys[i].values.to_numpy().view(np.uint64))
        starts, owner = found.starts[keep], owner[keep]
        sizes = np.bincount(owner, minlength=len(batch))
        return {"place": lists(starts - found.first[owner], sizes),
                **{f"w{i}": lists(spans_of(found.words, length, i + 1)[starts].view(np.int64), sizes) for i in range(2)}}

    near = texts.join(small_side(wanted.select("id", "copy")), ["id", "copy"], "left_semi").join(wanted, ["id", "copy"])
    seen = materialise(spark, map_texts(near, "t", ["id", "copy"], windows, "place array<long>, w0 array<long>, w1 array<long>", ("names",))
                       .select("id", "copy", F.explode(F.arrays_zip("place", "w0", "w1")).alias("w")).select("id", "copy", "w.*"), "windows")
    earliest = seen.groupBy("w0", "w1").agg(F.min("id").alias("first"))
    later = seen.join(earliest, ["w0", "w1"]).where("id > first").groupBy("id", "copy").agg(
        F.array_sort(F.collect_set("place")).alias("places"))
    # Windows that overlap or touch make one range.
    places = F.col("places")
    opens = F.filter(places, lambda p, i: (i == 0) | (p - F.get(places, i - 1) > length))
    closes = F.filter(places, lambda p, i: (i == F.size(places) - 1) | (F.get(places, i + 1) - p > length))
    parts = later.select("id", "copy", F.arrays_zip(opens.alias("start"), F.transform(closes, lambda p: p + length).alias("end")).alias("ranges"))
    return copies.union(parts)


def cut_repeats(rows: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = WINDOW) -> DataFrame:
    """(id column, ``n_words``, ``n_removed``, ``kept``) for every row: its words but the repeated ones, one space between.

    Null and empty texts keep an empty text; repeated rows stay; other columns are ignored.
    """
    found = materialise(rows.sparkSession, repeated_passages(rows, id_column, text, length), "repeats")
    keyed = rows.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("t")).withColumn("copy", F.xxhash64("t"))

    def kept(batch: pa.StringArray, ranges: pa.ListArray) -> dict:
        made = {"n_words": [], "n_removed": [], "kept": []}
        for value, cuts in zip(batch.to_pylist(), ranges.to_pylist()):
            words = value.encode().split()
            n = len(words)
            for r in reversed(cuts or []):
                del words[r["start"]:r["end"]]
            for column, x in zip(made.values(), (n, n - len(words), b" ".join(words).decode())):
                column.append(x)
        return made

    return map_texts(keyed.join(small_side(found, F.size("ranges") + 1), ["id", "copy"], "left"), "t", ["id"], kept,
                     "n_words long, n_removed long, kept string", ("ranges",)).withColumnRenamed("id", id_column)
