"""SimHash near-duplicates: an exact search for fingerprints that differ in a few bits.

Two 64-bit fingerprints with at most three different bits agree in one of four
blocks of 16 bits.  Fingerprints that share a block meet in one group.  Inside
it they are sorted by their rank in the Gray code, which puts similar patterns
side by side, and form a tree: a node stands for up to eight nodes below and
keeps the bits that all of them share.  Two nodes whose shared bits differ too
often are dropped with everything below them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerocast.llm.components import components
from aerocast.llm.texts import SPACE, map_texts, matching, small_side, text_bytes, word_bounds
from aerocast.session import materialise

BITS = 64
#: Fingerprints of a group that one task compares with each other; a larger group is split and its parts meet in pairs.
GROUP = 20_000
#: Node pairs whose children a task looks at together.
FRONTIER = 1 << 14
FAN = 8


def fingerprints(texts: pa.StringArray, shingle: int) -> np.ndarray:
    """The SimHash of each text, in lower case (A-Z only), over its shingles of words with repeats."""
    data, bounds = text_bytes(texts)
    begins, ends = word_bounds(data, bounds[:-1])
    sizes = np.diff(np.searchsorted(begins, bounds))
    # The words again, each followed by one space.
    follows = np.zeros(len(data) + 1, bool)
    follows[ends] = True
    kept = np.concatenate([~SPACE[data], [False]])
    lengths = ends - begins + 1
    starts = np.cumsum(lengths) - lengths
    line = np.full(int(lengths.sum()), 0x20, np.uint8)
    line[np.arange(len(line)) != np.repeat(starts + lengths - 1, lengths)] = data[kept[:-1]]
    line = line.tobytes().lower()

    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = np.repeat(sizes, sizes)
    place = np.arange(len(begins)) - first
    opens = np.flatnonzero((place + shingle <= size) | ((place == 0) & (size < shingle)))
    closes = np.minimum(opens + shingle, first[opens] + size[opens]) - 1
    a, b = starts[opens].tolist(), (starts[closes] + lengths[closes] - 1).tolist()
    hashes = np.fromiter((xxh64_intdigest(line[i:j], 42) for i, j in zip(a, b)), np.uint64, len(a))

    text = np.repeat(np.arange(len(texts)), sizes)[opens]
    ones, total = np.zeros((len(texts), BITS), np.int64), np.bincount(text, minlength=len(texts))
    for at in range(0, len(hashes), 1 << 18):
        bits = np.unpackbits(hashes[at:at + (1 << 18)].astype(">u8").view(np.uint8)).reshape(-1, BITS)
        owner = text[at:at + (1 << 18)]
        edge = np.flatnonzero(np.insert(np.diff(owner) != 0, 0, True))
        ones[owner[edge]] += np.add.reduceat(bits, edge, dtype=np.int64)
    return np.packbits(2 * ones > total[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches by the links ``a`` to ``b``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == root[b]).all():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]


def near_links(groups: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions) that join all codes of a group which chains of near codes connect."""
    order = np.lexsort((gray_rank(codes), groups))
    groups, codes = groups[order], codes[order]
    levels, edges = [(codes, codes)], []  # bits that are one in all, and in any, of a node's codes
    ids = groups
    while True:
        heads = np.flatnonzero(np.insert(ids[1:] != ids[:-1], 0, True))
        place = np.arange(len(ids)) - np.repeat(heads, np.diff(np.append(heads, len(ids))))
        if not place.any():
            break
        starts = np.flatnonzero(place % FAN == 0)
        every, some = levels[-1]
        levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)))
        edges.append(np.append(starts, len(ids)))
        ids = ids[starts]
    root = np.arange(len(codes))

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> None:
        nonlocal root
        if level == 0:
            apart = root[a] != root[b]
            root = forest(len(root), np.concatenate([np.arange(len(root)), a[apart]]), np.concatenate([root, b[apart]]))
            return
        every, some = levels[level - 1]
        for at in range(0, len(a), FRONTIER):
            x, y, below = a[at:at + FRONTIER], b[at:at + FRONTIER], edges[level - 1]
            wide, high = below[x + 1] - below[x], below[y + 1] - below[y]
            count = wide * high
            pair = np.repeat(np.arange(len(x)), count)
            step = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            i, j = below[x][pair] + step // high[pair], below[y][pair] + step % high[pair]
            new = i < j if level == 1 else i <= j
            i, j = i[new], j[new]
            shared = ~(every[i] ^ some[i]) & ~(every[j] ^ some[j])
            near = np.bitwise_count((every[i] ^ every[j]) & shared) <= distance
            if near.any():
                descend(level - 1, i[near], j[near])

    if edges:
        top = np.arange(len(ids))
        descend(len(edges), top, top)
    tied = np.flatnonzero(root != np.arange(len(root)))
    return order[tied], order[root[tied]]


def link_codes(codes: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``code`` within ``distance`` bits of each other."""
    width = BITS // (distance + 1)
    shared = codes.select("code", F.explode(F.array(*[
        F.lit(i << width) + F.shiftrightunsigned("code", i * width).bitwiseAND((1 << width) - 1)
        for i in range(distance + 1)])).alias("block"))
    large = materialise(codes.sparkSession, shared.groupBy("block").count().where(F.col("count") > GROUP).select(
        "block", F.ceil(2 * F.col("count") / GROUP).cast("int").alias("parts")), "large-groups")
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    dealt = shared.join(small_side(large), "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select(
        "code", "block", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")).alias("meet"), "code")

    def run(batches):
        held: list[pa.RecordBatch] = []

        def linked(batch: pa.Table):
            meet, code = (batch.column(i).to_numpy() for i in range(2))
            a, b = near_links(meet, code.view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(code[a]), pa.array(code[b])], names=["a", "b"])

        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            if len(rows) >= 200_000:  # all groups but the last one are complete
                meet = rows.column(0).to_numpy()
                cut = int(np.searchsorted(meet, meet[-1]))
                if cut:
                    yield linked(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
        if held:
            yield linked(pa.Table.from_batches(held))

    return dealt.repartition("meet").sortWithinPartitions("meet").mapInArrow(run, "a long, b long")


def near_groups(rows: DataFrame, id_column: str, text: str, shingle: int, distance: int) -> DataFrame:
    """(``id``, ``copy``: a hash of the text, ``code``, ``root``: the smallest code that links reach, ``first``: the smallest id there)."""
    spark = rows.sparkSession
    keyed = rows.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("copy"), F.col(text).alias("t"))
    printed = materialise(spark, map_texts(keyed, "t", ["id", "copy"], lambda t: {"code": fingerprints(t, shingle).view(np.int64)},
                                           "code long"), "fingerprints")
    codes = materialise(spark, printed.groupBy("code").agg(F.min("id").alias("least")), "codes")
    roots = components(link_codes(codes.select("code"), distance)).withColumnRenamed("node", "code")
    rooted = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    firsts = rooted.groupBy("root").agg(F.min("least").alias("first"))
    return printed.join(rooted.join(firsts, "root").select("code", "root", "first"), "code")


def near_duplicates(rows: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """(id column, ``fingerprint`` in hex, ``component_id``) for every row.

    ``component_id`` is the smallest id that links reach, where fingerprints
    link at ``distance`` bits or fewer; null if all of these ids are null.
    Texts with fewer words than a shingle hash as a whole; without words (null,
    empty) the fingerprint is 0.  Repeated rows stay; other columns are ignored.
    """
    return near_groups(rows, id_column, text, shingle, distance).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"))


def keep_firsts(rows: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, null ids last, and all its columns."""
    spark = rows.sparkSession
    counted = materialise(spark, near_groups(rows, id_column, text, shingle, distance).groupBy("root", "id", "copy").count(), "groups")
    first = counted.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "copy")).alias("kept"))
    judged = counted.join(first, "root").select(
        "id", "copy", "count", (F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("copy") == F.col("kept.copy"))).alias("kept"))
    judged = materialise(spark, judged.where("not kept or count > 1"), "not-alone")
    repeated = matching(rows, judged.where("kept").select("id", "copy"), "left_semi", id_column, text)
    return matching(rows, judged.select("id", "copy"), "left_anti", id_column, text).union(repeated.dropDuplicates([id_column, text]))
