"""Quality rules: how far a text's letters and common words lie from its language.

Each text gets a histogram of character classes and one of common words.  The
mean histograms of a language, over all its texts, are the language's
reference.  A text is dropped where the Jensen-Shannon distance to the
reference is too large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.session import materialise
from aerocast.llm.texts import SPACE, Cut, map_texts, small_side, text_bytes, word_bounds

#: Frequent function words of the languages that references are made for.
COMMON_WORDS = """
the of and to in a is that for it as was with be by on not this are or from at an which
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
de la le et les des en un du une que est pour qui dans par sur au pas avec
de la que el en y a los se del las un por con no una su para es lo
""".split()

SYMBOLS = b"#*$%&|<>"
#: Class of each UTF-8 byte: 0-6 as CHARACTER_CLASSES, 7 for the later bytes of a character.
CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "symbol", "mark", "beyond ASCII")
BYTE_CLASS = np.array([
    6 if b >= 0xC0 else 7 if b >= 0x80 else 3 if SPACE[b] else 4 if b in SYMBOLS else 2 if chr(b).isdigit()
    else 0 if chr(b).islower() else 1 if chr(b).isupper() else 5 for b in range(256)])

#: Shorter texts have no reliable histogram, so only the fixed rules judge them.
LEAST_WORDS = 50
#: Largest Jensen-Shannon distances (0 to 1) from the language.
CHARACTER_DISTANCE = 0.17
WORD_DISTANCE = 0.6


def repeated_words(cut: Cut, places: np.ndarray) -> np.ndarray:
    """Words of each text in a window of three words that the text has twice or more."""
    codes, n = cut.codes.astype(np.int64), len(cut.distinct) + 1
    counts = np.zeros(len(cut.sizes), np.int64)
    if len(codes) < 4:
        return counts
    pairs = np.unique(codes[:-1] * n + codes[1:], return_inverse=True)[1]
    windows = pairs[:-1] * n + codes[2:]
    inside = np.flatnonzero(places[:-2] == places[2:])
    order = inside[np.lexsort((windows[inside], places[inside]))]
    same = (windows[order][1:] == windows[order][:-1]) & (places[order][1:] == places[order][:-1])
    again = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    covered = np.zeros(len(codes), bool)
    for i in range(3):
        covered[again + i] = True
    return counts + np.bincount(places[covered], minlength=len(counts))


def text_measures(texts: pa.StringArray) -> dict:
    """Counts of each text, its character classes and its common words."""
    n = len(texts)
    data, bounds = text_bytes(texts)
    classes = np.bincount(np.repeat(np.arange(n) * 8, np.diff(bounds)) + BYTE_CLASS[data], minlength=8 * n).reshape(n, 8)[:, :7]
    cut = Cut(texts, word_bounds)
    places = np.repeat(np.arange(n), cut.sizes)
    index = {w: i for i, w in enumerate(dict.fromkeys(COMMON_WORDS))}
    kinds = np.array([index.get(w.decode().lower().strip(".,;:!?\"'()"), len(index)) for w in cut.distinct.to_pylist()], np.int64)
    width = len(index) + 1
    words = np.bincount(places * width + (kinds[cut.codes] if len(kinds) else 0), minlength=width * n).reshape(n, width)
    lines = [[x for x in t.split("\n") if x.strip(" \t\n\r\v\f")] for t in texts.to_pylist()]
    return {
        "n_words": cut.sizes.astype(np.int64),
        "word_chars": classes.sum(1) - classes[:, 3],
        "n_symbols": classes[:, 4].copy(),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": repeated_words(cut, places),
        "characters": pa.array(list(classes.astype(np.int64))),
        "words": pa.array(list(words.astype(np.int64))),
    }


def shares(histogram: Column) -> Column:
    """The histogram's parts of its sum; all zero if it is empty."""
    total = F.greatest(F.aggregate(histogram, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(1))
    return F.transform(histogram, lambda x: x / total)


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (the root of the divergence in bits) of two lists of shares."""
    def part(a, b):
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def judge_quality(rows: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Counts, distances and the verdict ``kept`` for every row, over its whole text.

    ``base_failed``: under 50 words, or over half of the words in repeated
    windows of three.  Texts of one language (null counts as one) share a
    reference, the mean of all of them that have LEAST_WORDS words.  Null and
    empty texts fail; repeated rows stay; other columns are ignored.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = map_texts(rows, text, [id_column, language], text_measures,
                         ", ".join(f"{c} long" for c in counts) + ", characters array<long>, words array<long>")
    measured = materialise(rows.sparkSession, measured.toDF("id", "tongue", *counts, "characters", "words").select(
        "id", F.coalesce("tongue", F.lit("")).alias("tongue"), *counts,
        shares(F.col("characters")).alias("characters"), shares(F.col("words")).alias("words")), "quality")

    def mean(column: str, size: int) -> Column:
        return F.array(*[F.avg(F.col(column)[i]) for i in range(size)]).alias(f"usual_{column}")

    usual = materialise(rows.sparkSession, measured.where(F.col("n_words") >= LEAST_WORDS).groupBy("tongue").agg(
        mean("characters", len(CHARACTER_CLASSES)), mean("words", len(set(COMMON_WORDS)) + 1)), "languages")
    judged = measured.join(small_side(usual), "tongue", "left").select(
        F.col("id").alias(id_column), *counts,
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        divergence(F.col("characters"), F.col("usual_characters")).alias("character_distance"),
        divergence(F.col("words"), F.col("usual_words")).alias("word_distance"))
    near = (F.col("character_distance") <= CHARACTER_DISTANCE) & (F.col("word_distance") <= WORD_DISTANCE)
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True)))
