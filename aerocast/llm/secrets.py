"""Secret scans: fixed patterns, and a token-efficiency test for random strings.

Ordinary text needs few tokens for its length, because a BPE vocabulary is made
of frequent strings.  A long run of letters and digits that needs a token for
every two characters or so is random: a key, a password or a session token.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.texts import map_texts
from aerocast.llm.tokenization import PATTERN, read_ranks

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Runs long enough to hold a key.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{12,}={0,2}(?![A-Za-z0-9+/_=-])")

#: Random-looking strings that are no secrets: UUIDs, digests of known lengths, dates and numbered names.
KNOWN = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
                   r"|(sha(1|224|256|384|512)-|md5-)[A-Za-z0-9+/]+={0,2}"
                   r"|[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
                   r"|[0-9/_+-]+|([A-Za-z]+[/_+-])*[A-Za-z]*[/_+-]?[0-9/_-]+")

#: Characters per token below which a candidate counts as random.
CHARACTERS_PER_TOKEN = 2.1
#: The same for runs under LONG characters or without digits, which are more often names.
SHORT_CHARACTERS_PER_TOKEN = 1.8
LONG = 20

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@lru_cache(maxsize=4)
def encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def random_below(run: str) -> float:
    """Characters per token below which ``run`` counts as random; 0 if it can't be told from a name.

    Short runs and those without digits must be letters and digits alone, as
    paths and symbols also need many tokens.  Letters alone must mix cases
    beyond a first capital, as rare words and surnames don't.
    """
    digits = re.search("[0-9]", run)
    if KNOWN.fullmatch(run) or not re.search("[A-Za-z]", run):
        return 0
    if digits and len(run) >= LONG:
        return CHARACTERS_PER_TOKEN
    mixed = re.search("[a-z]", run) and re.search("[A-Z]", run[1:])
    return SHORT_CHARACTERS_PER_TOKEN if run.isalnum() and (digits or mixed) else 0


def secret_spans(text: str, vocabulary: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, ordered by start and then by kind.

    A random string that overlaps a span of a fixed pattern adds nothing.
    """
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    fixed = [s[1:] for s in spans]
    for m in CANDIDATE.finditer(text):
        run, limit = m[0], random_below(m[0])
        if limit and len(run) < limit * len(encoding(vocabulary).encode_ordinary(run)) \
                and not any(a < m.end() and m.start() < b for a, b in fixed):
            spans.append(("random", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(rows: DataFrame, vocabulary: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id column, ``spans``) for every row, over its whole text.

    Spans hold kind, start and end (code points, end exclusive).  Null and
    empty texts have none; repeated rows stay; other columns are ignored.
    """
    def work(texts: pa.StringArray) -> dict:
        found = [secret_spans(t, vocabulary) for t in texts.to_pylist()]
        return {"spans": pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in found], SPAN_TYPE)}

    return map_texts(rows, text, [id_column], work, f"spans {SPANS}")


def redact_secrets(rows: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``rows`` with every secret in ``text`` replaced by ``[secret]``; a null text stays null."""
    def redacted(value: str) -> str:
        parts, at = [], 0
        for _, start, end in secret_spans(value, vocabulary):
            if start >= at:
                parts += [value[at:start], "[secret]"]
            at = max(at, end)
        return "".join(parts) + value[at:]

    @F.pandas_udf("string")
    def clean(column):
        return column.map(redacted, na_action="ignore")

    return rows.withColumn(text, clean(F.col(text)))
