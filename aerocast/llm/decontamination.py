"""Benchmark decontamination with a positional inverted index of the training texts.

The index stores where each word of the benchmark stands in the texts.  Each
window of an item looks up its rarest words.  Their places, less the words'
offsets in the item, must agree: that gives the place where the item would
begin in the text.  There all words of the item are compared, and runs of
agreeing words as long as a window are hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.texts import small_side
from aerocast.session import materialise

#: Words in a row that make a match.
WINDOW = 13
#: Words of each window whose places are intersected.
RAREST = 3
#: In place of a word: the number of words of a text.
COUNT = ""


def words(text: Column) -> Column:
    """Words in lower case (A-Z only): runs of letters, digits and characters beyond ASCII."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def benchmark_words(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """(``item``, ``id``, ``size``, ``at``, ``word``) of every different item; ``item`` tells items with the same id apart."""
    split = items.select(F.col(item).alias("id"), words(F.col(text)).alias("words")).distinct()
    return split.select(F.xxhash64("id", "words").alias("item"), "id", F.size("words").alias("size"),
                        F.posexplode("words").alias("at", "word"))


def build_index(rows: DataFrame, vocabulary: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (``id``, ``copy``, ``at``, ``word``) of the words in ``vocabulary``, stored in the shared folder.

    ``copy`` is a hash of the text, which tells rows with the same id apart.  Each
    row also has one posting of the word COUNT whose place is its number of words.
    """
    texts = rows.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("copy"), words(F.col(text)).alias("words"))
    every = texts.select("id", "copy", F.posexplode("words").alias("at", "word"))
    sizes = texts.select("id", "copy", F.size("words").alias("at"), F.lit(COUNT).alias("word"))
    return materialise(rows.sparkSession, every.join(small_side(vocabulary), "word", "left_semi").select(
        "id", "copy", "at", "word").union(sizes), "postings")


def anchors(items: DataFrame, index: DataFrame, window: int, rarest: int) -> DataFrame:
    """(``item``, ``key``, ``need``, ``at``, ``word``): the rarest words of each window; windows with the same ones share a key."""
    often = index.groupBy("word").agg(F.count("*").alias("often"))
    listed = items.join(often, "word", "left").groupBy("item", "size").agg(F.array_sort(F.collect_list(F.struct(
        "at", F.coalesce("often", F.lit(0)).alias("often"), "word"))).alias("all"))
    starts = F.sequence(F.lit(0), F.greatest(F.col("size") - window, F.lit(0)))
    ranked = listed.select("item", F.explode(F.transform(starts, lambda s: F.slice(F.array_sort(F.transform(
        F.slice("all", s + 1, F.lit(window)), lambda w: F.struct(w["often"].alias("often"), w["at"].alias("at"), w["word"].alias("word")))),
        1, rarest))).alias("chosen"))
    return ranked.select("item", F.array_sort("chosen.at").alias("key"), F.size("chosen").alias("need"), "chosen").distinct().select(
        "item", "key", "need", F.inline("chosen")).drop("often")


def phrase_matches(items: DataFrame, index: DataFrame, window: int = WINDOW, rarest: int = RAREST) -> DataFrame:
    """Exact occurrences of windows of items: (``id``, ``copy``, ``item``, ``first``, ``last``), places in the text, both inclusive.

    A window is ``window`` words in a row, or the whole of a shorter item; windows
    that follow each other make one match.
    """
    spark = index.sparkSession
    looked = materialise(spark, anchors(items, index, window, rarest), "anchors")
    begins = index.join(small_side(looked), "word").select(
        "id", "copy", "item", "key", "need", (index["at"] - looked["at"]).alias("begin"), looked["at"].alias("offset")).distinct()
    found = materialise(spark, begins.groupBy("id", "copy", "item", "key", "need", "begin").count().where("count = need").select(
        "id", "copy", "item", "begin").distinct(), "candidates")
    expected = found.join(small_side(items.drop("id")), "item").select(
        "id", "copy", "item", "size", "begin", F.col("at").alias("offset"), (F.col("begin") + F.col("at")).alias("at"), "word")
    expected = materialise(spark, expected.where("at >= 0"), "expected")
    # Only texts with a candidate are compared, so most of the index stays where it is.
    begun = materialise(spark, found.select("id", "copy").distinct(), "begun")
    stored = index.alias("i").join(small_side(begun, limit=1_000_000).alias("b"), F.expr("i.copy = b.copy and i.id <=> b.id"),
                                   "left_semi").alias("i")
    wanted = small_side(expected).alias("e")
    same = stored.join(wanted, F.expr("i.word = e.word and i.at = e.at and i.copy = e.copy and i.id <=> e.id")).select("e.*").distinct()
    # Agreeing words in a row have the same difference of offset and rank.
    rank = F.row_number().over(Window.partitionBy("id", "copy", "item", "begin").orderBy("offset"))
    runs = same.withColumn("run", F.col("offset") - rank).groupBy("id", "copy", "item", "begin", "size", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    return runs.where(F.col("last") - F.col("first") + 1 >= F.least("size", F.lit(window))).select("id", "copy", "item", "first", "last")


def proximity_matches(items: DataFrame, index: DataFrame, within: int, window: int = WINDOW, rarest: int = RAREST) -> DataFrame:
    """(``id``, ``copy``, ``item``, ``at``): the rarest words of some window stand within ``within`` words of the rarest one, in any order."""
    looked = materialise(index.sparkSession, anchors(items, index, window, rarest), "anchors")
    placed = index.join(small_side(looked.withColumnRenamed("at", "offset")), "word")
    first = placed.groupBy("item", "key", "word").count().groupBy("item", "key").agg(F.min_by("word", F.struct("count", "word")).alias("word"))
    a, b = placed.join(first, ["item", "key", "word"]).alias("a"), placed.alias("b")
    near = a.join(b, F.expr(f"a.id <=> b.id and a.copy = b.copy and a.item = b.item and a.key = b.key and abs(a.at - b.at) <= {within}"))
    return near.groupBy("a.id", "a.copy", "a.item", "a.key", "a.need", "a.at").agg(
        F.count_distinct("b.offset").alias("found")).where("found = need").select("id", "copy", "item", "at").distinct()


def contamination(rows: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """(id column, ``copy``, ``n_words``, ``n_hit``, ``items``) for every row.

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` holds
    the ids of the items that occur, sorted as strings (null ids left out).
    Null texts have no words and null items no windows; repeated rows stay.
    """
    asked = materialise(rows.sparkSession, benchmark_words(items, item, item_text), "benchmark")
    index = build_index(rows, asked.select("word").distinct(), id_column, text)
    matches = materialise(rows.sparkSession, phrase_matches(asked, index, window).join(
        small_side(asked.select("item", F.col("id").cast("string").alias("name")).distinct()), "item"), "matches")
    hit = matches.select("id", "copy", F.explode(F.sequence("first", "last")).alias("at")).distinct().groupBy("id", "copy").agg(
        F.count("*").alias("n_hit"))
    named = matches.groupBy("id", "copy").agg(F.array_sort(F.collect_set("name")).alias("items"))
    found = materialise(rows.sparkSession, hit.alias("h").join(named.alias("n"), F.expr("h.copy = n.copy and h.id <=> n.id")).select(
        "h.id", "h.copy", "n_hit", "items"), "contaminated")
    return index.where(F.col("word") == COUNT).alias("d").join(
        small_side(found, F.size("items") + 1).alias("f"), F.expr("d.copy = f.copy and d.id <=> f.id"), "left").select(
        F.col("d.id").alias(id_column), "d.copy", F.col("d.at").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least a twentieth of the words, and one, come from the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
