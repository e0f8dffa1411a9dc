"""Token counts, tokenizer alignment and whitening against brute force (all texts and vectors are made up)."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerocast.llm import alignment, counting, whitening

SPECIAL = "<|endoftext|>"
TEXTS = [
    (1, "The cat's hat, and the cat.\n\n  Don't!  "), (2, None), (3, ""), (4, " "), (5, f"a {SPECIAL} b{SPECIAL}{SPECIAL}c <|endof"), (6, "text|>"),
    (7, "中文 and 日本語　wide spaces 🦩🦩"), (8, "x" * 30_000), (9, "the cat " * 4000), (10, "▁ marks ▁"), (11, "é" * 50 + " ZQXJ9f3 \t tabs"),
    (11, "é" * 50 + " ZQXJ9f3 \t tabs"), (None, "The cat"), (12, "ab" * 9000 + "\x1c \x85 end"), (13, "日本語" * 3000),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows, null ids and columns named as those that operators make."""
    schema = "doc_id long, text string, row int, n int, rest string, keep0 int, groups int, count int"
    return spark.createDataFrame([(i, t, 1, 1, "x", 1, 1, 1) for i, t in TEXTS], schema).repartition(3)


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("common", [counting.COMMON, 5])
def test_counts_are_those_of_the_library(docs, monkeypatch, common):
    from tokenizers import Tokenizer

    monkeypatch.setattr(counting, "COMMON", common)  # five: nearly all pre-tokens meet their counts in the join
    monkeypatch.setattr(counting, "HELD", 10)
    plain = Tokenizer.from_file(path("byte_bpe_50k.json"))
    expected = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in TEXTS]
    assert in_order(counting.count_tokens(docs, path("byte_bpe_50k.json"), ["doc_id"]).collect()) == in_order(expected)


def aligned_by_hand():
    """Groups by walking both lists of ends, and pair counts in plain dictionaries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    plain, model = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    plain.encode_special_tokens = True
    a_bytes, b_bytes = (t.to_pylist() for t in (alignment.byte_level(path("byte_bpe_50k.json")), alignment.piece_model(path("piece_bpe_32k.model"))[1]))
    texts, held = [], Counter()
    for i, text in TEXTS:
        a, b = plain.encode(" " + (text or "")).ids, model.encode(text or "")
        groups = []
        if text and b"".join(b_bytes[x] for x in b) == (" " + text).encode():
            a_ends, b_ends = np.cumsum([len(a_bytes[x]) for x in a]).tolist(), np.cumsum([len(b_bytes[x]) for x in b]).tolist()
            before = (0, 0)
            for end in sorted(set(a_ends) & set(b_ends)):
                after = (a_ends.index(end, before[0]) + 1, b_ends.index(end, before[1]) + 1)
                groups.append((a[before[0]:after[0]], b[before[1]:after[1]]))
                before = after
        texts.append((i, groups))
        held.update({(x, y) for g, h in groups for x in g for y in h})
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    for i, groups in texts:
        links = [(x, y) for g, h in groups for x in g for y in h]
        yield (i, sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), len(links),
               sum(held[link] == highest[link[0]] for link in links), sum(held[link] for link in links),
               ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups))


@pytest.mark.parametrize("limits", [{}, {"PIECE": 3, "LISTED": 2, "COMMON": 7, "HELD": 20, "ALIGNED": 50}])
def test_alignment_equals_a_plain_walk(docs, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(alignment, name, value)
    made = alignment.align_tokenizers(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"), ["doc_id"])
    assert in_order(made.collect()) == in_order(aligned_by_hand())


def test_a_merge_in_pieces_finds_every_shared_end(monkeypatch):
    rng = np.random.default_rng(2)
    for piece in (1, 2, 3, 50):
        monkeypatch.setattr(alignment, "PIECE", piece)
        for _ in range(30):
            a, b = (np.unique(rng.integers(1, 60, rng.integers(0, 40))) for _ in range(2))
            x, y = alignment.shared_ends(a, b)
            assert a[x].tolist() == b[y].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_main_axes_of_hard_spectra():
    rng = np.random.default_rng(4)
    for variances in ([9, 4, 1, 0.1], [5, 5, 5, 1, 1], [1] * 6, [1e9, 3, 2, 1e-6], [7, 0, 0, 0], list(range(1, 40)), [3]):
        q = np.linalg.qr(rng.standard_normal((len(variances),) * 2))[0]
        v = q * np.array(variances, float) @ q.T
        axes = whitening.main_axes((v + v.T) / 2, 8)
        wanted = sorted(variances, reverse=True)[:8]
        assert np.allclose(axes.T @ axes, np.eye(len(wanted)), atol=1e-12)
        assert np.allclose(axes.T @ v @ axes, np.diag(wanted), atol=1e-12 * max(variances))


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, 1) for i, v in enumerate(rows)], "id long, v array<float>, x int, y int").select(
        "*", whitening.whole_steps(F.col("v")).alias("whole"))


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((60, 5)) * [3, 1, 0.5, 0.2, 0.1] + 2).astype(np.float32)
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1.0, 2.0], []]
    found = whitening.whiten(vectors(spark, [*good.tolist(), good[0].tolist(), *odd]), ["id"], "whole", 3).toPandas()
    x = np.floor(np.vstack([good, good[:1]]).astype(float) * 1024) + 100_000
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ axes[:, :1:-1] / np.sqrt(variances[:1:-1])
    got = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert np.allclose(abs(got), abs(expected), atol=1e-10) and found.identity_error.max() < 1e-10
    assert np.allclose(found.groupby("component").explained.first(), variances[:1:-1] / variances.sum())
    assert found[found.component == 1].sort_values("id").deviation.tolist() == ((61 * x - x.sum(0)) ** 2).sum(1).astype(int).tolist()


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]] * 3, [[]]])
def test_without_variance_nothing_is_whitened(spark, rows):
    assert whitening.whiten(vectors(spark, rows), ["id"], "whole").collect() == []


def test_empty_tables(docs):
    none = docs.limit(0)
    assert counting.count_tokens(none, path("byte_bpe_50k.json"), ["doc_id"]).collect() == []
    assert alignment.align_tokenizers(none, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"), ["doc_id"]).collect() == []
