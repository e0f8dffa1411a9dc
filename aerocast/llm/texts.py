"""Helpers that text operators share: Arrow slices of bounded size, batch-wide
word hashes and joins that broadcast only after a size check."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a Python worker handles at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

#: Rows up to which a table may be broadcast.
BROADCAST_ROWS = 200_000

def release_memory() -> None:
    """Give freed memory back to the system, as a Python worker lives on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: int = 0, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the running size of its text column passes ``limit``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64) + 64) // limit
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    for a, b in zip(starts, starts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def map_texts(rows: DataFrame, text: str, keep: list[str], work: Callable[..., dict], result: str,
              use: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` of every row and the columns that ``work`` makes from its whole text.

    ``work`` gets an Arrow array of texts (null reads as empty) and arrays of the
    columns ``use``; it returns a list or array for each column of the DDL
    string ``result``.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 * SLICE_BYTES))
    names = [f"k{i}" for i in range(len(keep))]
    chosen = rows.select(F.col(text).cast("string").alias("t"), *[F.col(k).alias(n) for k, n in zip(keep, names)],
                         *[F.col(u).alias(f"u{i}") for i, u in enumerate(use)])
    schema = ", ".join([*(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, chosen.schema.fields[1:])), result])
    last = 1 + len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                made = work(pc.fill_null(piece.column(0), ""), *piece.columns[last:])
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[1:last], *(x if isinstance(x, pa.Array) else pa.array(x) for x in made.values())],
                    names=[*names, *made])
            release_memory()

    made = chosen.mapInArrow(run, schema)
    return made.toDF(*keep, *made.columns[len(keep):])


#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Cut:
    """The pieces of a batch of texts: ``sizes`` pieces in each text, ``codes`` of all, and the ``distinct`` pieces."""

    def __init__(self, texts: pa.StringArray, pieces: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
        """``pieces`` gets the texts' bytes end to end and each text's first byte, and returns where pieces begin and end."""
        data, bounds = text_bytes(texts)
        begins, ends = pieces(data, bounds[:-1])
        self.sizes = np.diff(np.searchsorted(begins, bounds))
        # Arrow reads every second string of this array: the pieces without what lies between them.
        edges = np.empty(2 * len(begins) + 1, np.int32)
        edges[0:-1:2], edges[1::2], edges[-1] = begins, ends, len(data)
        every = pa.BinaryArray.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        coded = every.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()
        self.codes, self.distinct = coded.indices.to_numpy(), coded.dictionary


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts end to end, and the bounds of each text."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words are what lies between ASCII white space and the ends of texts."""
    space = np.concatenate([[True], SPACE[data], [True]])
    first = space[:-2] & ~space[1:-1]
    last = ~space[1:-1] & space[2:]
    inner = starts[(starts > 0) & (starts < len(data))]
    inner = inner[~SPACE[data[inner]]]
    first[inner] = True
    last[inner - 1] |= ~SPACE[data[inner - 1]]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def lists(values: np.ndarray, sizes) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each list."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection, the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def small_side(table: DataFrame, weight: Column | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint if its rows, or the sum of their ``weight``, are at most ``limit``; else as it is.

    The table is read for that, so pass a stored or cheap one.
    """
    size = table.agg(F.count("*") if weight is None else F.sum(weight)).first()[0] or 0
    return F.broadcast(table) if size <= limit else table


def matching(rows: DataFrame, keys: DataFrame, how: str, id_column: str, text: str) -> DataFrame:
    """``rows`` whose id and text hash are (``left_semi``) or aren't (``left_anti``) among ``keys`` (``id``, ``copy``); null ids match."""
    return rows.alias("row").join(
        small_side(keys).alias("key"),
        (F.xxhash64(f"row.{text}") == F.col("key.copy")) & F.col(f"row.{id_column}").eqNullSafe(F.col("key.id")), how)


def with_rare(counted: DataFrame, table: DataFrame, key: str, values: dict[str, str]) -> DataFrame:
    """``counted`` with what its ``rest`` adds: each column of ``values`` grows by n times the named column of ``table``.

    ``rest`` lists pairs of ``key`` and ``n`` for each ``row`` (unique).  Use it for keys that
    few rows have; frequent ones are cheaper to look up where rows are made.
    """
    found = counted.select("row", F.inline("rest")).join(table, key).groupBy("row").agg(
        *[F.sum(F.col("n") * F.col(v)).alias(f"more_{c}") for c, v in values.items()])
    return counted.join(found, "row", "left").withColumns(
        {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in values}).select(*counted.columns)


def unused(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    while name.lower() in map(str.lower, rows.columns):
        name += "_"
    return name
