"""Personal data: fixed patterns, and words that reveal the person behind them.

Removing an address doesn't hide its owner if a word beside it stands almost
only there.  How much a word reveals is estimated from the whole corpus: the
pointwise mutual information of word and entity, as a share of the entity's own
information.  At 1 the word gives the entity away; at 0 it says nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.llm.texts import small_side
from aerocast.session import materialise

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A match begins where a run of its first characters does, or right behind the match before it (\\G), so that
#: a long run is read once and not from each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
WORD = r"\p{L}++"
#: In the order of spans that start together.
KINDS = (*PATTERNS, "term")

#: Characters on either side of an entity whose words may reveal it.
CONTEXT = 100
#: Texts without the entity that every word is taken to stand in besides those seen, so a small corpus proves no word rare.
UNSEEN = 0.5
#: Share of an entity's information from which a word is removed.
DISCLOSURE = 0.9


def luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right counts double, less 9 if over 9."""
    places = F.sequence(F.lit(1), F.length(digits))

    def value(place: Column) -> Column:
        digit = F.substr(F.reverse(digits), place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, x: a + x) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def spans(text: Column, pattern: str, kind: str, valid) -> Column:
    """Matches from left to right that are ``valid``: structs of start, rank, end (code points) and kind."""
    rank = KINDS.index(kind)
    made = "array<struct<start:int,rank:int,end:int,kind:string>>"
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        new = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))).cast(made)
        return F.struct(end.alias("at"), F.when(part["match"].isNotNull() & valid(part["match"]), F.concat(done["spans"], new))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(made).alias("spans")), step, lambda done: done["spans"])


def personal_spans(text: Column) -> Column:
    """All matches of the fixed patterns, by start and then by kind."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return F.array_sort(F.concat(*[
        F.when(F.contains(text, F.lit(NEEDED[kind])) & (text.rlike("[0-9]") if kind != "email" else F.lit(True)),
               spans(text, pattern, kind, lambda m, kind=kind: is_valid(kind, m))).otherwise(none)
        for kind, pattern in PATTERNS.items()]))


def text_terms(texts: DataFrame) -> DataFrame:
    """(``copy``, ``term``) for the different words of every text, in lower case."""
    return texts.select("copy", F.explode(F.array_distinct(F.split(F.lower("t"), r"[^\p{L}]+"))).alias("term"))


def revealing_terms(contexts: DataFrame, texts: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """(``entity``, ``term``) where the term carries at least the share ``disclosure`` of the entity's information.

    ``contexts`` has ``copy`` (the text), ``entity`` and ``words``; ``texts`` has ``copy``
    and ``t``.  Equal texts count once.  Entities of a single text count as well.
    """
    spark = texts.sparkSession
    total = texts.select("copy").distinct().count()
    shared = F.log2(total * F.col("together") / (F.col("with_entity") * (F.col("with_term") + UNSEEN)))
    reveals = shared >= disclosure * F.log2(total / F.col("with_entity"))
    pairs = materialise(spark, contexts.select("copy", "entity", F.explode("words").alias("term")).distinct(), "beside")
    entities = contexts.groupBy("entity").agg(F.count_distinct("copy").alias("with_entity"))
    # A word stands in at least the texts that have it beside an entity: most common words are settled by that.
    least = pairs.groupBy("term").agg(F.count_distinct("copy").alias("with_term"))
    likely = materialise(spark, pairs.groupBy("entity", "term").agg(F.count("*").alias("together")).join(entities, "entity").join(
        least, "term").where(reveals).drop("with_term"), "likely")
    asked = small_side(materialise(spark, likely.select("term").distinct(), "terms"))
    spread = text_terms(texts).join(asked, "term", "left_semi").groupBy("term").agg(F.count_distinct("copy").alias("with_term"))
    return likely.join(spread, "term").where(reveals).select("entity", "term")


def find_personal_data(rows: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id column, ``copy``, ``spans``) for every row: personal data and the terms that reveal it.

    Spans are structs of start, rank, end (code points, end exclusive) and kind,
    by start and then by kind.  Null and empty texts have none; repeated rows stay.
    """
    spark = rows.sparkSession
    texts = rows.select(F.col(id_column).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("t")).withColumn(
        "copy", F.xxhash64("t"))
    near = F.transform("spans", lambda s: F.struct(
        F.substr("t", s["start"] + 1, s["end"] - s["start"]).alias("entity"),
        F.array_distinct(F.regexp_extract_all(F.lower(F.concat_ws(
            " ", F.substr("t", F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))),
            F.substr("t", s["end"] + 1, F.lit(CONTEXT)))), F.lit(WORD), F.lit(0))).alias("words")))
    marked = materialise(spark, texts.withColumn("spans", personal_spans(F.col("t"))).select(
        "id", "copy", "spans", near.alias("near")), "personal")
    contexts = marked.select("id", "copy", F.inline("near"))
    revealed = materialise(spark, revealing_terms(contexts, texts), "revealed")
    # An entity of many texts can have many terms, so only those that a text holds are joined to it.
    holders = materialise(spark, contexts.select("copy", "entity").distinct().join(
        small_side(revealed.select("entity").distinct()), "entity", "left_semi"), "holders")
    held = text_terms(texts.join(small_side(holders.select("copy").distinct()), "copy", "left_semi")).distinct()
    terms = materialise(spark, held.join(small_side(revealed), "term").join(holders, ["copy", "entity"]).groupBy("copy").agg(
        F.collect_set("term").alias("terms")), "revealing")
    found = texts.join(small_side(terms, F.size("terms") + 1), "copy").select(
        "copy", spans(F.col("t"), WORD, "term", lambda m: F.array_contains("terms", F.lower(m))).alias("more")).dropDuplicates(["copy"])
    found = materialise(spark, found, "terms-found")
    apart = F.filter("more", lambda m: ~F.exists("spans", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return marked.join(small_side(found, F.size("more") + 1), "copy", "left").select(
        F.col("id").alias(id_column), "copy",
        F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", apart))).alias("spans"))


def sanitise(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first one counts."""
    def step(done: Column, s: Column) -> Column:
        new = F.concat(done["text"], F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), new.alias("text"))).otherwise(done)

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                       lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1, F.length(text))))
