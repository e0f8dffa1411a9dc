"""Byte-level BPE: whole texts to token ids with character offsets, and back.

The vocabulary is a rank file (one base64 token and its rank per line).  A
text is cut by ``PATTERN``; inside each piece the adjacent pair whose joined
bytes have the lowest rank merges first.  Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.texts import SPACE, Cut, lists, map_texts, text_bytes

#: How texts are cut into pieces before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible, else the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=4)
def tokenizer(path: str):
    """A ``tokenizers`` encoder for a rank file, or the one that a ``.json`` file describes.

    Every split of a token into two known tokens becomes a merge with that
    token's rank, so any adjacent pair merges that a rank file allows.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    if path.endswith(".json"):
        return Tokenizer.from_file(path)
    ranks, chars = read_ranks(path), byte_characters()
    shown = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = [(shown[token[:i]], shown[token[i:]])
              for token in sorted(ranks, key=ranks.get)
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    made = Tokenizer(models.BPE({shown[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return made


@lru_cache(maxsize=4)
def byte_table(path: str) -> pa.BinaryArray:
    """The bytes of each token, in order of id."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def token_bytes(ids: pa.ListArray, table: pa.BinaryArray) -> pa.BinaryArray:
    """The bytes that each list of ids stands for; ``table`` has those of each id."""
    pieces = table.take(ids.flatten())
    _, bounds, data = pieces.buffers()
    sizes = pc.fill_null(ids.value_lengths(), 0).to_numpy()
    ends = np.frombuffer(bounds, np.int32)[np.concatenate([[0], np.cumsum(sizes)])]
    whole = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), data])
    return pc.if_else(ids.is_valid(), whole, pa.scalar(None, pa.binary())) if ids.null_count else whole


LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
SIGN = np.array([b < 0x80 and not chr(b).isalnum() and not SPACE[b] for b in range(256)])


def chunk_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts before ASCII white space that follows a visible character, and before ASCII signs that follow a-z.

    ``PATTERN`` never joins these, so chunks encode alone as they do in their
    text, and most texts share most of them.  After a character that may be
    a wide space (its bytes begin with C2, E1, E2 or E3) the text is not cut.
    """
    behind = np.concatenate([np.zeros(3, np.uint8), data])[:len(data) + 2]
    wide = np.isin(behind[:-2], [0xE1, 0xE2, 0xE3]) | (behind[1:-1] == 0xC2)
    before = behind[2:]
    cut = SPACE[data] & ~SPACE[before] & ~((before >= 0x80) & wide)
    cut |= SIGN[data] & LETTER[before]
    cut[starts[starts < len(data)]] = True
    begins = np.flatnonzero(cut)
    return begins, np.append(begins[1:], len(data))[:len(begins)]


#: Ids of chunks that a worker has met, by rank file; it stops growing at CACHED_CHUNKS.
_known: dict[str, dict[bytes, bytes]] = {}
CACHED_CHUNKS = 100_000
PIECES = regex.compile(PATTERN)
TO_CHARACTERS = dict(enumerate(byte_characters()))


def chunk_ids(chunks: list[bytes], vocabulary: str) -> list[bytes]:
    """Ids of each chunk, as the bytes of 32-bit numbers; frequent chunks are encoded once per worker."""
    known, model = _known.setdefault(vocabulary, {}), tokenizer(vocabulary).model
    found = list(map(known.get, chunks))
    for i, ids in enumerate(found):
        if ids is None:
            chunk = chunks[i]
            pieces = [chunk] if chunk.removeprefix(b" ").isalpha() else map(str.encode, PIECES.findall(chunk.decode()))
            found[i] = array("i", [token.id for piece in pieces
                                   for token in model.tokenize(piece.decode("latin-1").translate(TO_CHARACTERS))]).tobytes()
            if len(known) < CACHED_CHUNKS:
                known[chunk] = found[i]
    return found


def text_ids(texts: pa.StringArray, vocabulary: str) -> pa.ListArray:
    """Token ids of each text."""
    cut = Cut(texts, chunk_bounds)
    ids = chunk_ids(cut.distinct.to_pylist(), vocabulary)
    sizes = np.array(list(map(len, ids)), np.int64) // 4
    flat = np.frombuffer(b"".join(ids), np.int32)
    taken = sizes[cut.codes]
    ends = np.concatenate([[0], np.cumsum(taken)])
    at = np.repeat((np.cumsum(sizes) - sizes)[cut.codes] - ends[:-1], taken) + np.arange(ends[-1])
    return lists(flat[at], np.diff(ends[np.concatenate([[0], np.cumsum(cut.sizes)])]))


def encode_texts(rows: DataFrame, vocabulary: str, keep: list[str], text: str = "text",
                 offsets: bool = False) -> DataFrame:
    """Token ids of every whole text, decoded again: columns ``keep``, ``ids``, ``decoded``; one row per input row.

    ``decoded`` has the bytes that the ids stand for.  With ``offsets`` the columns ``starts`` and
    ``ends`` follow: the code points that each token covers; the
    tokens of a split character all cover it.  A null or empty text has no
    ids.  Repeated rows stay; other columns are ignored.
    """
    def encoded(texts: pa.StringArray) -> dict:
        found, table = text_ids(texts, vocabulary), byte_table(vocabulary)
        made = {"ids": found, "decoded": token_bytes(found, table)}
        return {**made, **character_offsets(texts, found, table)} if offsets else made

    return map_texts(rows, text, keep, encoded, "ids array<int>, decoded binary" + ", starts array<int>, ends array<int>" * offsets)


def character_offsets(texts: pa.StringArray, ids: pa.ListArray, table: pa.BinaryArray) -> dict[str, pa.ListArray]:
    """First and last code point (exclusive) of each token, from the bytes of the texts and the tokens' sizes."""
    data, bounds = text_bytes(texts)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # begun before each byte
    sizes = pc.binary_length(table).to_numpy()[ids.flatten().to_numpy()]
    ends, counts = np.cumsum(sizes, dtype=np.int64), pc.fill_null(ids.value_lengths(), 0).to_numpy()
    before = np.repeat(characters[bounds[:-1]], counts)
    return {"starts": lists((characters[ends - sizes + 1] - 1 - before).astype(np.int32), counts),
            "ends": lists((characters[ends] - before).astype(np.int32), counts)}


def decode_ids(rows: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that their stored ids stand for; a null list gives null.

    The result is binary, because a slice of ids may begin or end inside a
    character; ``decode(decoded, 'UTF-8')`` reads the bytes of whole texts.
    """
    @F.arrow_udf("binary")
    def read_back(lists_of_ids: pa.Array) -> pa.Array:
        return token_bytes(lists_of_ids, byte_table(vocabulary))

    return rows.withColumn(decoded, read_back(F.col(ids)))
