"""Token counts without token ids: a text is as long as its pre-tokens together.

A byte-level tokenizer cuts a text into pre-tokens and encodes each alone.  So
every distinct pre-token of all texts is encoded once, and a text's count is
the sum over its pre-tokens of frequency times pieces.  The most frequent
pre-tokens are looked up where texts are read; the others, which few texts
have, meet their counts in a join.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.texts import Cut, lists, map_texts, release_memory, slices, with_rare
from aerocast.llm.tokenization import PIECES, TO_CHARACTERS, chunk_bounds, tokenizer
from aerocast.session import materialise

#: Most frequent pre-tokens, which every worker holds (about 100 bytes each).
COMMON = 200_000
#: Distinct pre-tokens that a task gathers before it passes them on.
HELD = 200_000
#: Tokens that fit into one training sequence.
TOKEN_LIMIT = 1024


def special_strings(vocabulary: str) -> list[bytes]:
    """Strings that the tokenizer takes out of a text as one token each before it cuts the rest."""
    added = tokenizer(vocabulary).get_added_tokens_decoder().values()
    if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added):
        raise ValueError(f"{vocabulary}: added tokens that depend on their neighbours are not supported")
    return sorted((t.content.encode() for t in added), key=len, reverse=True)


class PreTokens:
    """The pre-tokens of a batch of texts: ``distinct`` ones, and for each text their ``codes`` (with ``places``, the text's number)."""

    def __init__(self, texts: pa.StringArray, specials: list[bytes]):
        marks = re.compile(b"|".join(map(re.escape, specials))) if specials else None

        def bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            spans = np.array([m.span() for m in marks.finditer(data.tobytes())] if marks else [], np.int64).reshape(-1, 2)
            of = np.searchsorted(starts, spans - [0, 1], "right")
            spans = spans[of[:, 0] == of[:, 1]]
            if not len(spans):
                return chunk_bounds(data, starts)
            # A special string is whole; it ends what stands before it and begins what follows.
            begins, _ = chunk_bounds(data, np.unique(np.concatenate([starts, spans.ravel()])))
            span = np.searchsorted(spans[:, 0], begins, "left") - 1
            begins = begins[(span < 0) | (begins >= spans[span, 1])]
            return begins, np.append(begins[1:], len(data))

        cut, index, parts = Cut(texts, bounds), {}, []
        known = set(specials)
        for chunk in cut.distinct.to_pylist():
            alone = chunk in known or chunk.removeprefix(b" ").isalpha()
            parts.append([index.setdefault(p, len(index)) for p in ([chunk] if alone else map(str.encode, PIECES.findall(chunk.decode())))])
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        flat = np.fromiter((i for p in parts for i in p), np.int64, int(sizes.sum()))
        taken = sizes[cut.codes]
        first = (np.cumsum(sizes) - sizes)[cut.codes]
        self.distinct = list(index)
        self.codes = flat[np.repeat(first - (np.cumsum(taken) - taken), taken) + np.arange(taken.sum())]
        self.places = np.repeat(np.repeat(np.arange(len(texts)), cut.sizes), taken)


def count_pieces(pre_tokens: list[bytes], vocabulary: str) -> list[int]:
    """Tokens of each pre-token; a special string is one."""
    model, specials = tokenizer(vocabulary).model, set(special_strings(vocabulary))
    return [1 if p in specials else len(model.tokenize(p.decode("latin-1").translate(TO_CHARACTERS))) for p in pre_tokens]


def distinct_pre_tokens(rows: DataFrame, text: str, vocabulary: str) -> DataFrame:
    """Every distinct pre-token of all texts (``piece``), its frequency ``n`` and its number of ``tokens``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, specials = Counter(), special_strings(vocabulary)

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["piece", "n"])

        for batch in batches:
            for part in slices(batch):
                found = PreTokens(part.column(0), specials)
                held.update(dict(zip(found.distinct, np.bincount(found.codes, minlength=len(found.distinct)).tolist())))
                if len(held) > HELD:
                    yield passed_on()
                    held.clear()
        yield passed_on()
        release_memory()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(count_pieces(batch.column(0).to_pylist(), vocabulary), pa.int64())], ["piece", "n", "tokens"])

    whole = rows.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("t"))
    pieces = whole.mapInArrow(gather, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return pieces.mapInArrow(encoded, "piece binary, n long, tokens long")


def count_tokens(rows: DataFrame, vocabulary: str, keep: list[str], text: str = "text") -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, with the columns ``keep``; one row per input row.

    Counts are those of the tokenizer in the ``.json`` file ``vocabulary`` without
    added beginnings or ends; its special strings inside a text are one token
    each.  Null and empty texts have no tokens; repeated rows stay; other columns are ignored.
    """
    spark = rows.sparkSession
    pieces = materialise(spark, distinct_pre_tokens(rows, text, vocabulary), "pre-tokens")
    common = pieces.orderBy(F.desc("n"), "piece").limit(COMMON).select("piece", "tokens").toArrow()
    held = spark.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in common.columns))))

    def counted(texts: pa.StringArray) -> dict:
        known, found = held.value, PreTokens(texts, special_strings(vocabulary))
        tokens = np.array([known.get(p, 0) for p in found.distinct], np.int64)
        sums = np.bincount(found.places, tokens[found.codes], len(texts)).astype(np.int64)
        rare = tokens[found.codes] == 0
        pairs, n = np.unique(found.places[rare] * (len(found.distinct) + 1) + found.codes[rare], return_counts=True)
        places, codes = np.divmod(pairs, len(found.distinct) + 1)
        rest = pa.StructArray.from_arrays(
            [pa.array([found.distinct[c] for c in codes.tolist()], pa.binary()), pa.array(n.astype(np.int64))], ["piece", "n"])
        return {"n_bytes": pc.binary_length(texts).cast(pa.int64()), "n_tokens": sums,
                "rest": lists(rest, np.bincount(places, minlength=len(texts)))}

    numbered = rows.select(F.monotonically_increasing_id().alias("row"), *[F.col(k).alias(f"keep{i}") for i, k in enumerate(keep)],
                           F.col(text).alias("whole"))
    inner = ["row", *[f"keep{i}" for i in range(len(keep))]]
    made = map_texts(numbered, "whole", inner, counted, "n_bytes long, n_tokens long, rest array<struct<piece: binary, n: long>>")
    if pieces.count() > COMMON:
        made = with_rare(materialise(spark, made, "counted"), pieces.select("piece", "tokens"), "piece", {"n_tokens": "tokens"})
    return made.select(*[F.col(f"keep{i}").alias(k) for i, k in enumerate(keep)], "n_bytes", "n_tokens")
