"""Embedding links, whitening and token alignment on small made-up rows, against brute force."""

import hashlib
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripstream.llm import queries, token_links, vector_forest, whitening


def vectors_near(rng, count, dims=64, least=0.9, most=0.95):
    """Pairs of random unit vectors with a cosine between ``least`` and ``most``."""
    a, b = rng.normal(size=(2, count, dims))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    c = rng.uniform(least, most, (count, 1))
    return np.stack([a, c * a + np.sqrt(1 - c**2) * b], axis=1).reshape(-1, dims)


def brute_links(x: np.ndarray, cosine: float = 0.9) -> np.ndarray:
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= cosine
    np.fill_diagonal(links, False)
    return links


def first_reached(links: np.ndarray) -> np.ndarray:
    low = np.arange(len(links))
    a, b = np.nonzero(links)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        if (new == low).all():
            return low
        low = new


@pytest.fixture(scope="module")
def crowded():
    rng = np.random.default_rng(3)
    crowd = rng.normal(size=64)
    tight = crowd + rng.normal(size=(900, 64)) * 0.05
    loose = crowd + rng.normal(size=(300, 64)) * 0.33
    return np.concatenate([tight, loose, np.repeat(tight[:1], 50, axis=0), rng.normal(size=(1500, 64)), vectors_near(rng, 40)])


def linked(spark, rows, cosine=0.9):
    frame = spark.createDataFrame(rows, "id long, vector array<double>").repartition(5).withColumn("row", F.lit(1)).withColumn("cell", F.lit("x"))
    return sorted((r["id"], r["n_links"], r["component_id"]) for r in vector_forest.link_near(frame, cosine).collect())


def test_links_around_and_across_a_crowd_match_brute_force(spark, crowded, monkeypatch):
    monkeypatch.setattr(vector_forest, "BLOCK", 200)
    links = brute_links(crowded)
    assert 100 < (links[900:1200].sum(axis=1) > 0).sum()
    got = linked(spark, [(i, v.tolist()) for i, v in enumerate(crowded)])
    found = sum(n for _, n, _ in got)
    assert 0.99 * links.sum() <= found <= links.sum()
    assert np.mean([low == c for (_, _, c), low in zip(got, first_reached(links), strict=True)]) > 0.99


def test_forest_finds_pairs_just_above_the_least_cosine(spark):
    x = vectors_near(np.random.default_rng(5), 6000, least=0.9, most=0.92)
    got = linked(spark, [(i, v.tolist()) for i, v in enumerate(x)])
    assert sum(n == 1 and c == i // 2 * 2 for i, n, c in got) >= 0.95 * len(x)


def test_vectors_that_cannot_link(spark):
    one, nan = [1.0, 2.0], float("nan")
    rows = [(1, one), (2, one), (2, one), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [nan, 1.0]), (8, [math.inf, 1.0]), (9, [1.0, 2.0, 3.0]), (None, one)]
    got = linked(spark, [r for r in rows if r[0] is not None])
    assert got == [(1, 2, 1), (2, 2, 1), (2, 2, 1), *[(i, 0, i) for i in range(3, 10)]]
    assert linked(spark, []) == []
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    assert {tuple(r) for r in vector_forest.link_near(frame).where("id is null").collect()} == {(None, 3, 1)}


def whitened(spark, x, count):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(x)], "key long, x array<bigint>").repartition(3).withColumn("n", F.lit(1))
    return whitening.whiten(frame, count).toPandas()


def test_whitening_matches_dense_eigenvectors(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(700, 40)) @ rng.normal(size=(40, 40)) * 20).astype(np.int64) + 1_000_000
    got, n = whitened(spark, x.tolist(), 5), len(x)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :5]
    white = got.pivot(index="key", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(white) - np.abs(want)).max() < 1e-9
    assert np.allclose(white.T @ white / n, np.eye(5), atol=1e-9)
    assert got["identity_error"].max() < 1e-9
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:5] / values.sum(), rtol=1e-12)
    assert got.groupby("key")["deviation"].first().tolist() == np.square(n * x - x.sum(axis=0)).sum(axis=1).tolist()


def test_whitening_needs_several_rounds_and_certifies(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(900, 64)) * 64).astype(np.int64)
    assert len(x[0]) > 8 + whitening.GUARD
    got = whitened(spark, x.tolist(), 8)
    centred = x - x.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / len(x))[::-1]
    assert np.allclose(got.groupby("component")["explained"].first(), values[:8] / values.sum(), rtol=1e-12)


def test_whitening_of_odd_tables(spark):
    assert whitened(spark, [], 3).empty
    assert whitened(spark, [[1, 2]] * 4, 3).empty
    flat = whitened(spark, [[0, 5], [2, 5], [4, 5], [4, 5], [1], None], 3)
    assert flat["component"].tolist() == [1] * 4
    assert flat["n"].tolist() == [4] * 4
    big = whitened(spark, [[0], [1 << 40], [3 << 30]], 1)
    assert big["deviation"].isna().any()


# Made-up texts: odd spaces, symbols of the vocabularies, repeats and other scripts.
TEXTS = [
    "The cat sat on the mat, the cat sat.", "  two  spaces \n\n  and\tlines \n", "x", " ", "\n", None, "", "a▁b", "naïve café 你好 🙂 ẞ",
    "<|endoftext|> and </s> <0x41> stay text", "The cat sat on the mat, the cat sat.", "end ", "wörd\x00\x1c x　y  z", "it's 12345 o'clock   ", "ab" * 3000,
]


def plain_alignment(texts, folder):
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, links, out = token_links._byte_letters(), {}, {}
    for key, text in enumerate(texts):
        out[key] = [0, 0, 0, 0, 0, 0, ""]
        if not text:
            continue
        coded = left.encode(" " + text, add_special_tokens=False)
        a = list(zip(coded.ids, [bytes(letters[c] for c in t) for t in coded.tokens], strict=True))
        b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()) for i in right.encode(text)]
        if not all(b"".join(t for _, t in side) == (" " + text).encode() for side in (a, b)):
            continue
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, t in side:
                own.append((i, at, at + len(t)))
                at += len(t)
            spans.append(own)
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts, strict=False)]
        links[key] = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        out[key] = [len(a), len(b), len(groups), len(links[key]), 0, 0, hashlib.sha256(";".join(groups).encode()).hexdigest()]
    held, most = Counter(p for own in links.values() for p in set(own)), defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    for key, own in links.items():
        out[key][4:6] = sum(held[p] == most[p[0]] for p in own), sum(held[p] for p in own)
    return {key: tuple(row) for key, row in out.items()}


@pytest.mark.parametrize("chars", [40, 8_000_000])
def test_token_links_match_plain_alignment(spark, monkeypatch, chars):
    monkeypatch.setattr(token_links, "SEGMENT_CHARS", chars)
    folder = os.environ["TOKENIZER_DIR"]
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "key long, text string").repartition(3).withColumn("pair", F.lit(1))
    got = token_links.link_tokens(frame, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    want = plain_alignment(TEXTS, folder)
    assert sum(row[0] > 0 for row in want.values()) >= 10
    assert {r["key"]: tuple(r)[1:] for r in got.collect()} == want
    empty = token_links.link_tokens(frame.limit(0), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert empty.count() == 0


def test_vector_jobs_over_a_table_with_odd_rows(spark, odd):
    table = spark.read.parquet(os.path.join(odd, "embeddings.parquet")).collect()
    sound = {r["vec_id"]: r["embedding"] for r in table if r["embedding"] is not None and None not in r["embedding"] and np.isfinite(r["embedding"]).all()}
    kept = queries.near_copy_vectors(spark, odd).collect()
    assert sorted(r["vec_id"] for r in kept) == sorted(r["vec_id"] for r in table)
    white = queries.whitened_vectors(spark, odd).toPandas()
    assert len(white) == 32 * len(sound)
    assert white["n"].unique().tolist() == [len(sound)]
    assert white["identity_error"].max() < 1e-4
