"""Scoring texts with a word model smoothed by deleted interpolation.

A word's probability after the word before it mixes three estimates: how
often the pair was seen after that context, how often the word was seen at
all, and an even share for every known word and one unknown.  The weights of
the mixture depend on how often the context was seen, and are learned by
expectation-maximisation on training documents left out of the counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.llm.blocks import answers, ask, byte_codes, pack, scatter, summaries, unpack
from tripstream.operators.joins import bounded_broadcast

FOLDS = 10
SCORED_ONLY, LEFT_OUT, COUNTED = 0, 1, 2
# Contexts are grouped by the power of two of their count.
CONTEXT_GROUPS = 48
# Probabilities are rounded to quarter powers of two while the weights are learned.
STEPS = 4
LEVELS = 128

END = np.uint64(0x5BD1E995A1B2C3D4)
SMOOTHING = 0.1


def tokens(ends: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token its hash, the hash of the one before it, and its document; each text closes with an end token."""
    codes = np.frombuffer(text.lower(), np.uint8)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.diff(inside.view(np.int8), prepend=0, append=0)
    starts, lengths = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - np.flatnonzero(edges == 1)
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max(initial=1)), 0x9E3779B97F4A7C15 | 1, np.uint64)
    powers[0] = 1
    parts = byte_codes(11)[codes[inside]] * np.multiply.accumulate(powers)[within]
    words = np.add.reduceat(parts, first) if len(first) else np.zeros(0, np.uint64)
    doc = np.searchsorted(ends, starts, side="right")
    # Each document's end follows its words, so every token moves by the number of documents before it.
    stream = np.full(len(words) + len(ends), END, np.uint64)
    stream[np.arange(len(words)) + doc] = words
    owner = np.repeat(np.arange(len(ends)), np.bincount(doc, minlength=len(ends)) + 1)
    return stream, np.concatenate([[END], stream[:-1]]).astype(np.uint64), owner


def _keys(ends: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of words (even) and pairs (odd), where each token's word and pair are among them, and its document."""
    word, before, owner = tokens(ends, text)
    single = scatter(word) & ~np.uint64(1)
    pair = scatter(before * np.uint64(0xC2B2AE3D27D4EB4F) + (word ^ word >> np.uint64(33))) | np.uint64(1)
    keys, place = np.unique(np.concatenate([single, pair]), return_inverse=True)
    return keys, place[: len(word)], place[len(word) :], owner


def _count(docs: list, ends: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A block's keys with their counts in counted and in left-out documents."""
    keys, single, pair, owner = _keys(ends, text)
    use = np.array([d["use"] for d in docs])[owner]
    both = np.concatenate([single, pair])
    return keys, np.column_stack([np.bincount(both, np.tile(use == part, 2), len(keys)) for part in (COUNTED, LEFT_OUT)])


def _vocabulary(keys: np.ndarray, totals: np.ndarray) -> list[int]:
    """Distinct words and tokens, in counted documents and in all training documents."""
    words = totals[keys & np.uint64(1) == 0].astype(np.int64)
    counted, training = words[:, 0], words.sum(axis=1)
    return [int((counted > 0).sum()), int(counted.sum()), int((training > 0).sum()), int(training.sum())]


def _estimates(single: np.ndarray, pair: np.ndarray, owner: np.ndarray, counts: np.ndarray, n: int, v: int) -> np.ndarray:
    """Per token the estimate by its context, by the word alone and by an even share, and its context's count."""
    word = counts[single].astype(float)
    # The first word of a text follows an end; ends are as many as texts.
    end = word[-1] if len(word) else 0.0
    context = np.concatenate([[end], word[:-1]])
    return np.column_stack([counts[pair] / np.maximum(context, 1), word / max(n, 1), np.full(len(word), 1 / (v + 1)), context])


def _group(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), CONTEXT_GROUPS - 1)


def learn_weights(cells: dict[int, float]) -> np.ndarray:
    """Mixture weights per context group from counts of (group, rounded estimates)."""
    code, seen = np.array(list(cells), np.int64), np.array(list(cells.values()), float)
    group, by_pair, by_word = code // LEVELS**3, code // LEVELS**2 % LEVELS, code // LEVELS % LEVELS
    back = lambda level: np.where(level == LEVELS - 1, 0.0, 2.0 ** (-level / STEPS))
    chances = np.column_stack([back(by_pair), back(by_word), 2.0 ** (-(code % LEVELS) / STEPS)])
    weights = np.full((CONTEXT_GROUPS, 3), 1 / 3)
    weights[0] = (0, 0.5, 0.5)
    before = -np.inf
    while len(code):
        mixed = weights[group] * chances
        total = mixed.sum(axis=1)
        gain = float(seen @ np.log(total))
        if gain - before < 1e-7 * abs(gain):
            break
        before = gain
        share = mixed / total[:, None] * seen[:, None]
        sums = np.column_stack([np.bincount(group, s, CONTEXT_GROUPS) for s in share.T])
        # A small even count keeps rarely seen groups from ruling anything out.
        sums[:, 1:] += 0.01
        sums[1:, 0] += 0.01
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Every document ``(doc_id, text)`` with its length and log probabilities.

    One document in ten, by the checksum of its id, is held out of training;
    another tenth serves to learn the weights.  ``base_score`` is a plain
    smoothed word model for comparison.  Null and empty texts have one token,
    the end; documents without an id count as training.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS, F.lit(FOLDS - 1))
    use = F.when(fold == 0, SCORED_ONLY).when(fold == 1, LEFT_OUT).otherwise(COUNTED)
    blocks = pack(docs.select(F.struct("doc_id", use.alias("use")).alias("doc"), (use == LEFT_OUT).cast("int").alias("part"), "text"))
    replies = ask(blocks, _count, _vocabulary)
    v, n, v_all, n_all = (int(x) for x in np.resize(summaries(replies), 4))

    def cells(block: pa.Table, reply: pa.Table) -> pa.Table:
        _, ends, text = unpack(block)
        _, single, pair, owner = _keys(ends, text)
        by_pair, by_word, even, context = _estimates(single, pair, owner, answers(reply, 2)[:, 0], n, v).T
        level = lambda p: np.where(p > 0, np.minimum(-np.log2(np.maximum(p, 1e-300)) * STEPS + 0.5, LEVELS - 2), LEVELS - 1).astype(np.int64)
        code, seen = np.unique(((_group(context) * LEVELS + level(by_pair)) * LEVELS + level(by_word)) * LEVELS + level(even), return_counts=True)
        return pa.table({"cell": code, "seen": seen})

    asked = replies.where("block >= 0").groupBy("block")
    left_out = blocks.where("part = 1")
    learned = left_out.groupBy("block").cogroup(replies.join(bounded_broadcast(left_out.select("block")), "block", "left_semi").groupBy("block"))
    seen = learned.applyInArrow(cells, "cell long, seen long").groupBy("cell").agg(F.sum("seen"))
    weights = learn_weights({r[0]: r[1] for r in seen.collect()})

    def scores(block: pa.Table, reply: pa.Table) -> pa.Table:
        own, ends, text = unpack(block)
        _, single, pair, owner = _keys(ends, text)
        counts = answers(reply, 2).astype(np.int64).sum(axis=1)
        estimates = _estimates(single, pair, owner, counts, n_all, v_all)
        chance = (estimates[:, :3] * weights[_group(estimates[:, 3])]).sum(axis=1)
        word = counts[single]
        plain = np.log10((word + SMOOTHING) / (n_all + SMOOTHING * (v_all + 1)))
        total = lambda x: np.bincount(owner, x, len(own))
        return pa.table({
            "doc_id": pa.array([d["doc_id"] for d in own], pa.int64()),
            "held_out": pa.array([d["use"] == SCORED_ONLY for d in own], pa.bool_()),
            "n_tokens": np.bincount(owner, minlength=len(own)),
            "n_known": total(word > 0).astype(np.int64),
            "train_tokens": np.full(len(own), n_all, np.int64),
            "base_score": total(plain),
            "score": total(np.log10(chance)),
        })

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(asked).applyInArrow(scores, schema)
