"""Removing text that an earlier document already has, with sorted suffixes.

Every string of ``LENGTH`` bytes has an anchor: the short piece in it whose
hash is smallest.  Equal strings have equal anchors, so only text around
anchors that several documents share needs sorting, and strings with one
anchor meet in one group.  Around an anchor that very many documents share,
strings meet by their own hash instead.  In a group the suffixes are sorted in two stages: those
smaller than their successor directly, all others by scanning the buckets of
first bytes.  Neighbours with a common prefix of ``LENGTH`` bytes are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.llm.blocks import BLOCK_BYTES, answers, ask, byte_codes, pack, scatter, unpack

LENGTH = 50
ANCHOR = 24
# Text whose shared pieces meet in one group, and the pieces of a group that are sorted at once.
GROUP_BYTES = 4_000_000
SORTED_BYTES = 500_000
NO_ID = (1 << 63) - 1
RADIX = 0x9E3779B97F4A7C15
# Anchors are found for so many bytes at once, which keeps the arrays in cache.
STRIDE = 1 << 17


def _anchors(text: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string start, where its anchor begins, and the anchor's hash."""
    hashes, width = codes[text], 1
    power = RADIX
    while width < 16:
        hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
        power, width = power * power % (1 << 64), width * 2
        if width == 8:
            eight, at_eight = hashes, power
    # 24 bytes are 16 and 8.
    hashes = hashes[: len(eight) - 16] * np.uint64(at_eight) + eight[16:]
    hashes = scatter(hashes)
    best = hashes >> np.uint64(24) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    span, width = LENGTH - ANCHOR + 1, 1
    while width * 2 <= span:
        best, width = np.minimum(best[:-width], best[width:]), width * 2
    best = np.minimum(best[: len(best) - (span - width)], best[span - width :])
    place = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return place, hashes[place]


def pieces(ends: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor: first start, last start, anchor hash and document."""
    data, codes = np.frombuffer(text, np.uint8), byte_codes(7)
    found = []
    for at in range(0, len(data) - LENGTH + 1, STRIDE):
        place, key = _anchors(data[at : at + STRIDE + LENGTH - 1], codes)
        fresh = np.diff(place, prepend=-1) != 0
        fresh[ends[(ends > at) & (ends < at + len(place))] - at] = True
        cut = np.flatnonzero(fresh)
        found.append(np.column_stack([at + cut, at + np.append(cut[1:], len(place)) - 1, key[cut].astype(np.int64)]))
    first, last, key = np.concatenate([np.zeros((0, 3), np.int64), *found]).T
    # Strings that reach past their document's last byte aren't strings of the document.
    doc = np.searchsorted(ends, first, side="right")
    last = np.minimum(last, ends[np.minimum(doc, len(ends) - 1)] - 1 - LENGTH)
    real = last >= first
    # Anchors have small hashes; mixed again, their keys spread over all groups.
    return first[real], last[real], scatter(key[real].astype(np.uint64)), doc[real]


def _ids(docs: list) -> np.ndarray:
    return np.array([NO_ID if d["doc_id"] is None else d["doc_id"] for d in docs], np.int64)


def _anchor_documents(docs: list, ends: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A block's anchors and how many of its documents have each."""
    _, _, key, doc = pieces(ends, text)
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    fresh = np.diff(key, prepend=~key[:1]) != 0
    keys = key[fresh]
    another = fresh | (np.diff(doc, prepend=-1) != 0)
    return keys, np.bincount(np.cumsum(fresh)[another] - 1, minlength=len(keys))[:, None]


def _words_at(text: np.ndarray, at: np.ndarray, skip: int) -> np.ndarray:
    """Eight bytes from ``at + skip`` as one big-endian number."""
    return np.ndarray((len(text) - 7,), ">u8", text, strides=(1,))[at + skip].astype(np.uint64)


def _direct_sort(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Suffixes in order of their first bytes, eight at a time among those still equal."""
    tied, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for skip in range(0, LENGTH, 8):
        word = _words_at(text, at[tied], skip)
        order = np.argsort(word)
        if skip:
            # By group, then by word: ranks fit both into one number.
            fresh = np.diff(word[order], prepend=~word[order[:1]]) != 0
            rank = np.empty(len(word), np.int64)
            rank[order] = np.cumsum(fresh)
            order = np.argsort(group << 32 | rank)
        at[tied], word = at[tied][order], word[order]
        starts = (np.diff(word, prepend=~word[:1]) != 0) | (np.diff(group, prepend=-1) != 0)
        again = ~(starts & np.append(starts[1:], True))
        tied, group = tied[again], np.cumsum(starts)[again]
        if not len(tied):
            break
    return at


def sort_suffixes(text: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Positions where ``real`` in order of their suffixes' first ``LENGTH`` bytes.

    Pieces of text are followed by at least ``LENGTH`` zero bytes where
    ``real`` is false.
    """
    n = len(text)
    step = np.append(np.sign(np.diff(text.astype(np.int16))), -1).astype(np.int8)
    last = real & ~np.append(real[1:], False)
    step[last] = -1
    # Within a run of one byte, the step that ends the run decides.
    there = np.where(step != 0, np.arange(n), n - 1)
    up = step[np.minimum.accumulate(there[::-1])[::-1]] > 0

    rising = _direct_sort(text, np.flatnonzero(real & up))
    first = text[rising]
    cuts = np.searchsorted(first, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def hand_down(scanned: np.ndarray, byte: int) -> np.ndarray:
        """Give the falling suffixes right before the scanned ones to their buckets; those of this bucket are returned."""
        before = scanned[scanned > 0] - 1
        before = before[real[before] & ~up[before]]
        if not len(before):
            return before
        head = text[before]
        order = np.argsort(head, kind="stable")
        before, head = before[order], head[order]
        edges = np.flatnonzero(np.diff(head.astype(np.int16), prepend=-1))
        same = before[:0]
        for a, b in zip(edges, np.append(edges[1:], len(head)), strict=True):
            if head[a] == byte:
                same = before[a:b]
            else:
                waiting[head[a]].append(before[a:b])
        return same

    # The bytes that end a piece come first in their buckets, as what follows them is empty.
    hand_down(np.flatnonzero(last) + 1, -1)
    done = []
    for byte in range(256):
        front = np.concatenate([rising[:0], *waiting[byte]])
        while len(front):
            done.append(front)
            front = hand_down(front, byte)
        direct = rising[cuts[byte] : cuts[byte + 1]]
        done.append(direct)
        hand_down(direct, byte)
    return np.concatenate(done)


def repeated_starts(texts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of every string of ``LENGTH`` bytes that a piece of a smaller id has too."""
    lengths = np.array([len(t) for t in texts], np.int64)
    gap = bytes(LENGTH + 8)
    text = np.frombuffer(gap.join(texts) + gap, np.uint8)
    begins = np.cumsum(lengths + len(gap)) - lengths - len(gap)
    piece = np.repeat(np.arange(len(texts), dtype=np.int32), lengths + len(gap))
    offset = np.arange(len(text), dtype=np.int32) - begins.astype(np.int32)[piece]
    order = sort_suffixes(text, offset < lengths[piece])
    order = order[offset[order] <= lengths[piece[order]] - LENGTH]
    # The common prefix of neighbours, as far as it matters.
    equal = np.ones(max(len(order) - 1, 0), bool)
    for skip in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        word = _words_at(text, order, skip)
        equal &= word[1:] == word[:-1]
    if not len(order):
        return order, order
    starts = np.flatnonzero(np.append(True, ~equal))
    lowest = np.repeat(np.minimum.reduceat(ids[piece[order]], starts), np.diff(np.append(starts, len(order))))
    later = order[ids[piece[order]] > lowest]
    return piece[later], offset[later]


def seen_earlier(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Which pieces are the same as a piece of a smaller id, and so repeated from end to end."""
    lowest: dict[bytes, int] = {}
    repeated = np.zeros(len(texts), bool)
    for i in np.argsort(ids, kind="stable").tolist():
        repeated[i] = lowest.setdefault(texts[i], ids[i]) < ids[i]
    return repeated


def single_strings(text: bytes, first: np.ndarray, stop: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every string of ``LENGTH`` bytes in some pieces as a piece of its own: start, stop, hash and document."""
    counts = stop - first - LENGTH + 1
    start = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    hashes = [xxhash.xxh3_64_intdigest(text[a : a + LENGTH]) for a in start.tolist()]
    return start, start + LENGTH, scatter(np.array(hashes, np.uint64)), np.repeat(doc, counts)


def _spans(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans joined."""
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order]) if len(end) else end
    fresh = np.append(True, begin[1:] > end[:-1]) if len(begin) else np.zeros(0, bool)
    last = np.append(np.flatnonzero(fresh)[1:] - 1, len(begin) - 1) if len(begin) else np.zeros(0, np.int64)
    return np.column_stack([begin[fresh], end[last]]).astype("<i8")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document ``(doc_id, text)`` with its ``spans`` to remove and the bytes ``kept``.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts in
    a document with a smaller id.  Strings are judged on the input and never
    cross documents.  Null texts count as empty; documents without an id come
    after all others; rows with equal ids don't count as earlier than each
    other.
    """
    blocks = pack(docs.select(F.struct("doc_id").alias("doc"), F.lit(0).alias("part"), "text"))
    replies = ask(blocks, _anchor_documents)
    buckets = max(1, blocks.count() * BLOCK_BYTES // GROUP_BYTES)

    def share(block: pa.Table, reply: pa.Table) -> pa.Table:
        """Text around shared anchors, each distinct piece once; repeats within the block are settled here."""
        own, ends, text = unpack(block)
        ids = _ids(own)
        first, last, key, doc = pieces(ends, text)
        _, place = np.unique(key, return_inverse=True)
        holders = answers(reply, 1)[:, 0][place]
        stop = last + LENGTH

        def settle(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            again = seen_earlier([text[a:b] for a, b in zip(first[some].tolist(), stop[some].tolist(), strict=True)], ids[doc[some]])
            return some[again], some[~again]

        settled, sent = settle(np.flatnonzero(holders > 1))
        spans = _spans(first[settled], stop[settled])
        # Each document may have another piece around a common anchor: too many for one group.
        common = holders[sent] > SORTED_BYTES // LENGTH
        if common.any():
            alone = single_strings(text, first[sent[common]], stop[sent[common]], doc[sent[common]])
            first, stop, key, doc = (np.concatenate([x[sent[~common]], y]) for x, y in zip((first, stop, key, doc), alone, strict=True))
            settled, sent = settle(np.arange(len(first)))
            spans = np.concatenate([spans, _spans(first[settled], stop[settled])])
        bucket = (key[sent] % np.uint64(buckets)).astype(np.int64)
        sent = sent[np.argsort(bucket, kind="stable")]
        bucket.sort()
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        groups = np.split(sent, cuts[1:]) if len(cuts) else []
        name = block["block"][0].as_py()
        return pa.table({
            "bucket": pa.array([*bucket[cuts].tolist(), name % buckets], pa.int64()),
            "block": pa.array([name] * (len(groups) + 1), pa.int64()),
            "ids": pa.array([*[ids[doc[g]].tobytes() for g in groups], b""], pa.binary()),
            "begins": pa.array([*[first[g].tobytes() for g in groups], b""], pa.binary()),
            "lengths": pa.array([*[(stop[g] - first[g]).tobytes() for g in groups], b""], pa.binary()),
            "keys": pa.array([*[key[g].tobytes() for g in groups], b""], pa.binary()),
            "text": pa.array([*[b"".join(text[a:b] for a, b in zip(first[g].tolist(), stop[g].tolist(), strict=True)) for g in groups], b""], pa.binary()),
            "spans": pa.array([*[b""] * len(groups), spans.tobytes()], pa.binary()),
        })

    def compare(table: pa.Table) -> pa.Table:
        """Spans to remove in each block that sent text."""
        numbers = lambda name: [np.frombuffer(x, "<i8") for x in table[name].to_pylist()]
        ids, begins, lengths, keys = (np.concatenate(numbers(n)) for n in ("ids", "begins", "lengths", "keys"))
        row = np.repeat(np.arange(len(table)), [len(x) for x in numbers("ids")])
        whole = b"".join(table["text"].to_pylist())
        stops = np.cumsum(lengths)
        texts = [whole[a:b] for a, b in zip((stops - lengths).tolist(), stops.tolist(), strict=True)]
        again = seen_earlier(texts, ids)
        fresh = np.flatnonzero(~again)
        part = keys[fresh] // buckets % (1 + int(lengths[fresh].sum()) // SORTED_BYTES)
        found = [(fresh[:0], fresh[:0])]
        for some in np.split(fresh[np.argsort(part)], np.cumsum(np.bincount(part))[:-1]) if len(fresh) else []:
            at, offset = repeated_starts([texts[i] for i in some.tolist()], ids[some])
            found.append((some[at], offset))
        piece, offset = (np.concatenate(x) for x in zip(*found, strict=True))
        begin = np.concatenate([begins[piece] + offset, begins[again]])
        end = np.concatenate([begins[piece] + offset + LENGTH, begins[again] + lengths[again]])
        owner = np.concatenate([row[piece], row[again]])
        order = np.argsort(owner, kind="stable")
        parts = np.split(order, np.cumsum(np.bincount(owner, minlength=len(table)))[:-1])
        spans = [s + _spans(begin[p], end[p]).tobytes() for s, p in zip(table["spans"].to_pylist(), parts, strict=True)]
        return pa.table({"block": table["block"], "spans": pa.array(spans, pa.binary())})

    def cut(block: pa.Table, found: pa.Table) -> pa.Table:
        own, ends, text = unpack(block)
        spans = np.frombuffer(b"".join(found["spans"].to_pylist()), "<i8").reshape(-1, 2)
        spans = _spans(spans[:, 0], spans[:, 1])
        edges = np.searchsorted(spans[:, 0], ends)
        kept, removed = [], []
        for start, end, low, high in zip([0, *(ends[:-1]).tolist()], ends.tolist(), [0, *edges[:-1].tolist()], edges.tolist(), strict=True):
            mine = spans[low:high].tolist()
            stops = [start, *[x for span in mine for x in span], end - 1]
            kept.append(b"".join(text[a:b] for a, b in zip(stops[::2], stops[1::2], strict=True)))
            removed.append([{"start": a - start, "end": b - start} for a, b in mine])
        return pa.table({
            "doc_id": pa.array([d["doc_id"] for d in own], pa.int64()),
            "spans": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": pa.array(kept, pa.binary()),
        })

    around = blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        share, "bucket long, block long, ids binary, begins binary, lengths binary, keys binary, text binary, spans binary"
    )
    found = around.groupBy("bucket").applyInArrow(compare, "block long, spans binary")
    schema = "doc_id long, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut, schema)
