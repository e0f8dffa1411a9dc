"""Jobs over the text tables of a folder: each reads whole tables and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.llm import (alignment, chat, counting, decontamination, extraction, quality, sanitisation, secrets, simhash, substrings,
                          tokenization, toxicity, whitening)
from aerocast.session import materialise
from aerocast.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def vocabulary(name: str) -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation (rows by turn) as one training text, read back: counts and digests of its turns and of what is learnt.

    A turn replies to the one before it.  Rows with equal turns follow each
    other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("place"))
    node = lambda place: F.struct("conv_id", place.alias("place"))
    messages = materialise(conversations.sparkSession, placed.select(
        node(F.col("place")).alias("id"), F.when(F.col("place") > 1, node(F.col("place") - 1)).alias("parent"),
        F.lit(0).alias("score"), "role", "text"), "messages")
    read_back = chat.format_conversations(messages).select(
        F.col("leaf.conv_id").alias("conv_id"), F.char_length("formatted").cast("long").alias("formatted_chars"),
        chat.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat.read_loss(F.col("formatted"), F.col("loss")), "").alias("learnt"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(written).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), digest(F.col("learnt")).alias("loss_sha256"), "formatted_chars")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from the benchmark, and from which items."""
    found = decontamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        digest(F.array_join("items", ",")).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over three words, and the first document that links of three bits or fewer reach."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, distance=3)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 50 words or more that an earlier one has."""
    return substrings.cut_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", digest(F.col("kept")).alias("kept_sha256"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to, and the characters that each token covers."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    return tokenization.encode_texts(read(spark, folder, "documents"), ranks, ["doc_id"], offsets=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.btrim(F.to_json("ids"), F.lit("[]"))).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "starts", "ends")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, their digest, and all spans."""
    found = secrets.find_secrets(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    fixed = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[counted(F.col("spans"), kind) for kind in ("assign", "access", "hex")],
        digest(listed(fixed)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_text(read(spark, folder, "pages"), ["page_id", "url"]).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed patterns, their digest, and all spans."""
    found = sanitisation.find_personal_data(read(spark, folder, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *[counted(F.col("spans"), kind) for kind in sanitisation.PATTERNS],
                        digest(listed(fixed)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return quality.judge_quality(read(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a quarter of the ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = read(spark, folder, "documents")
    weights = toxicity.fit_toxicity(documents, read(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, weights, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    return counting.count_tokens(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), ["doc_id"]).withColumn(
        "over_limit", F.col("n_tokens") > counting.TOKEN_LIMIT)


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers stand for each other in every document: counts, and a digest of the groups."""
    made = alignment.align_tokenizers(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"), ["doc_id"])
    return made.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                       F.when(F.col("n_a") > 0, digest(F.col("groups"))).otherwise("").alias("groups_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight main axes of all, with unit variance along each."""
    vectors = read(spark, folder, "embeddings").select("vec_id", whitening.whole_steps(F.col("embedding")).alias("vector"))
    return whitening.whiten(vectors, ["vec_id"], "vector")
