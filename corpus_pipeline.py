"""A corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder), works on all that the one before it
kept, and returns documents with the same columns; the last returns token ids.
``folder`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm import decontamination, secrets, simhash, tokenization, toxicity
from aerocast.llm.queries import read, vocabulary
from aerocast.llm.texts import matching, unused
from aerocast.session import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold, by a model of all labelled ones."""
    score = unused(docs, "score")
    weights = toxicity.fit_toxicity(docs, read(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, weights, docs.columns, score=score).where(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that SimHash fingerprints link."""
    return simhash.keep_firsts(docs, shingle=3, distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that have less than a twentieth of their words from the benchmark."""
    found = decontamination.contamination(docs, read(spark, folder, "benchmark"))
    dirty = found.where(decontamination.is_contaminated(F.col("n_words"), F.col("n_hit")))
    return matching(docs, materialise(spark, dirty.select(F.col("doc_id").alias("id"), "copy").distinct(), "dirty"),
                    "left_anti", "doc_id", "text")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return secrets.redact_secrets(docs, vocabulary("byte_bpe_50k.tiktoken")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    return tokenization.encode_texts(docs, ranks, ["doc_id", "text"]).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
