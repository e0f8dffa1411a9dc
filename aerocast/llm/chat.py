"""Chat formatting: reply trees to one training text per chosen path.

Self-joins that double their reach find every message's root, the score of the
path to it, and then all messages of the chosen paths, in as many rounds as the
logarithm of the longest path.  Texts join only the chosen paths.

A message reads ``<|turn|>role<|text|>text<|end|>`` and a line feed.  Inside roles
and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no text can pass
for a control string, and reading back restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.session import materialise

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(value: Column) -> Column:
    return F.replace(F.replace(F.coalesce(value, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(value: Column) -> Column:
    return F.regexp_replace(value, r"(?s)\\(.)", "$1")


def paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """(``leaf``, ``id``, ``back``: steps from the leaf) for the ``best`` root-to-leaf paths of every tree.

    ``messages`` has ``id`` (unique), ``parent`` and ``score``.  Paths rank by the
    sum of their scores (null: 0), then by length, then by the leaf's id.  A
    message whose parent is missing is a root; one whose parents form a circle
    belongs to no path.
    """
    spark = messages.sparkSession
    known = messages.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    hops = [materialise(spark, messages.join(known, "parent", "left").select(
        "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.coalesce("score", F.lit(0)).cast("double").alias("total"),
        F.lit(1).cast("long").alias("length"), F.when(F.col("known").isNull(), F.col("id")).alias("root")), "replies")]
    most = hops[0].count()
    # Each round jumps twice as far; without circles all messages know their root when the reach passes their number.
    while 2 ** (len(hops) - 1) <= most and hops[-1].where("up is not null").limit(1).count():
        one, two = hops[-1].alias("one"), hops[-1].alias("two")
        hops.append(materialise(spark, one.join(two, F.col("one.up") == F.col("two.id"), "left").select(
            "one.id", "two.up", (F.col("one.total") + F.coalesce("two.total", F.lit(0.0))).alias("total"),
            (F.col("one.length") + F.coalesce("two.length", F.lit(0))).alias("length"),
            F.coalesce("one.root", "two.root").alias("root")), "replies"))
    rank = F.row_number().over(Window.partitionBy("root").orderBy(F.desc("total"), F.desc("length"), "id"))
    leaves = hops[-1].where("root is not null").join(hops[0].select(F.col("up").alias("id")), "id", "left_anti")
    found = leaves.withColumn("rank", rank).where(F.col("rank") <= best).select(
        F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("back"))
    for k in range(len(hops) - 1, -1, -1):
        jump = hops[k].where("up is not null").select("id", "up")
        found = found.union(found.join(jump, "id").select("leaf", F.col("up").alias("id"), F.col("back") + 2 ** k))
        if k:
            found = materialise(spark, found, "paths")
    return found


def format_conversations(messages: DataFrame, best: int = 1, learnt: str = "assistant") -> DataFrame:
    """(``leaf``, ``formatted``, ``loss``) for each of the ``best`` paths of every reply tree.

    ``messages`` has ``id``, ``parent``, ``score``, ``role`` and ``text``; null roles and
    texts are empty.  ``loss`` lists the spans (code points, end exclusive) of
    the texts whose role is ``learnt``, which a model should learn to write.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turns = paths(messages, best).join(messages.select("id", "role", "text"), "id").select(
        "leaf", "back", head.alias("head"), escape(F.col("text")).alias("body"), (F.col("role") == learnt).alias("learnt"))
    before = Window.partitionBy("leaf").orderBy(F.desc("back"))
    size = F.char_length("head") + F.char_length("body") + len(END)
    placed = turns.withColumn("start", F.sum(size).over(before) - F.char_length("body") - len(END))
    parts = F.array_sort(F.collect_list(F.struct(
        "start", (F.col("start") + F.char_length("body")).alias("end"), "learnt",
        F.concat("head", "body", F.lit(END)).alias("part"))))
    return placed.groupBy("leaf").agg(parts.alias("parts")).select(
        "leaf", F.array_join(F.col("parts.part"), "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: F.coalesce(p["learnt"], F.lit(False))),
                    lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) list that a formatted conversation holds."""
    turns = F.filter(F.split(formatted, r"<\|end\|>\n", -1), lambda t: t != "")

    def turn(part: Column) -> Column:
        fields = F.split(F.substr(part, F.lit(len(TURN) + 1)), r"<\|text\|>", -1)
        return F.struct(unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text"))

    return F.transform(turns, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were written."""
    return F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
