"""Near copies by SimHash fingerprints, found through Golay codes.

A fingerprint is cut into three segments.  Of four differing bits, at most
one segment can hold more than two, so two segments are always close.  The
binary Golay code turns a segment into the code words within distance four
of it: one or six, of 4,096.  Two segments that differ in up to two bits share
one, because the code word nearest to their midpoint is that close to both.
Joining on pairs of segment keys therefore misses no link, and every
candidate is verified on the whole fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.llm.common import stored
from tripstream.llm.components import connected

SEED = 42
# Segments of the fingerprint as (lowest bit, number of bits).
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 4
# Shingle hashes whose bits are counted at once.
BLOCK = 65_536
# Buckets up to this size are compared position by position for all buckets at once; larger ones one by one.
SMALL_BUCKET = 12


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's word shingles."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(joined))
    n = max(1, len(starts) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[len(ends) - n :].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[at : at + BLOCK], ends[at : at + BLOCK], strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Every row of ``(doc, text)`` as ``(doc, fingerprint)``; ``doc`` may be any column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint((t.as_py() or "").encode(), shingle) for t in batch["text"]]
            yield pa.record_batch({"doc": batch["doc"], "fingerprint": pa.array(prints, pa.int64())})

    schema = docs.select("doc", F.lit(0).cast("bigint").alias("fingerprint")).schema
    return docs.select("doc", "text").mapInArrow(run, schema)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial x^11+x^9+x^7+x^6+x^5+x+1."""
    rest = words.astype(np.uint32)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (0b101011100011 << (bit - 11)), rest)
    return rest


def golay_corrections() -> tuple[np.ndarray, np.ndarray]:
    """Per remainder, the error patterns of up to four bits, as a table of six with a mask."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)], np.uint32)
    rests = _syndrome(errors)
    order = np.argsort(rests, kind="stable")
    counts = np.bincount(rests, minlength=2048)
    place = np.arange(len(errors)) - np.repeat(np.cumsum(counts) - counts, counts)
    table, there = np.zeros((2048, counts.max()), np.uint32), np.zeros((2048, counts.max()), bool)
    table[rests[order], place], there[rests[order], place] = errors[order], True
    return table, there


def bucket_keys(prints: np.ndarray, corrections: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, and the index of the fingerprint that each belongs to."""
    table, there = corrections
    near, real = [], []
    for low, bits in SEGMENTS:
        segment = (prints.view(np.uint64) >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.uint32)
        rest = _syndrome(segment)
        near.append(((segment[:, None] ^ table[rest]) >> 11).astype(np.int64))
        real.append(there[rest])
    keys, owners = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        both = near[i][:, :, None] << 12 | near[j][:, None, :] | pair << 24
        owner, *_ = where = np.nonzero(real[i][:, :, None] & real[j][:, None, :])
        keys.append(both[where])
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MOST_BITS


def _spanning_links(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected in one bucket, each print compared with those not reached yet."""
    left, reached = prints, []
    while len(left) or reached:
        if not reached:
            reached, left = [left[:1]], left[1:]
        at = reached.pop()
        near = _close(left, at)
        found, left = left[near], left[~near]
        if len(found):
            yield np.repeat(at, len(found)), found
            reached += np.split(found, len(found))


def links_in_buckets(keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Verified links ``(a, b)`` between fingerprints in the same bucket; ``keys`` are sorted."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(keys)))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    small = np.repeat((sizes > 1) & (sizes <= SMALL_BUCKET), sizes)
    k, p = keys[small], prints[small]
    for step in range(1, SMALL_BUCKET):
        linked = (k[step:] == k[:-step]) & _close(p[step:], p[:-step])
        found.append((p[:-step][linked], p[step:][linked]))
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET], strict=True):
        found += _spanning_links(prints[start : start + size])
    return np.unique(np.column_stack([np.concatenate(side) for side in zip(*found, strict=True)]), axis=0)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within the bit distance."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corrections = golay_corrections()
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            for at in range(0, len(own), 4096):
                keys, owners = bucket_keys(own[at : at + 4096], corrections)
                yield pa.record_batch({"key": keys, "fingerprint": own[at : at + 4096][owners]})

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, own = batch["key"].to_numpy(), batch["fingerprint"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if last or (held and len(keys) and held[-1][0][-1] != keys[0]):
                held.append((keys[:last], own[:last]))
                yield _pairs(held)
                held = []
            if len(keys):
                held.append((keys[last:], own[last:]))
        if held:
            yield _pairs(held)

    buckets = prints.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    return buckets.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long").distinct()


def _pairs(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    links = links_in_buckets(*(np.concatenate(side) for side in zip(*held, strict=True)))
    return pa.record_batch({"a": np.ascontiguousarray(links[:, 0]), "b": np.ascontiguousarray(links[:, 1])})


def group_near_copies(docs: DataFrame, doc_id: Column, carry: list[str], shingle: int = 4) -> DataFrame:
    """Rows with the ``carry`` columns, ``fingerprint``, ``component`` and ``component_id``.

    Documents whose fingerprints differ in at most four bits are linked;
    ``component`` names what is connected and ``component_id`` is its smallest
    ``doc_id``, null if none has one.  Null, empty and blank texts have
    fingerprint zero and link like any other.
    """
    rows = docs.select(F.struct(doc_id.alias("id"), F.struct(*carry).alias("row")).alias("doc"), "text")
    prints = stored(with_fingerprints(rows, shingle), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc.id").alias("first_id")), "fingerprint-classes")
    roots = connected(fingerprint_links(classes)).select(F.col("node").alias("fingerprint"), "root")
    rooted = classes.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component")
    )
    first = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(first, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select("doc.row.*", "fingerprint", "component", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """One document of each group of near copies, the one with the smallest ``doc_id``, unchanged.

    Repeated rows count as copies.  A document without an id stays only where
    no other in its group has one.
    """
    own = F.xxhash64("doc_id", "text")
    groups = group_near_copies(docs.select("doc_id", "text", own.alias("own")), F.col("doc_id"), ["doc_id", "own"], shingle)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "own"))
    chosen = groups.groupBy("component").agg(first.alias("first")).select("first.own")
    tagged = docs.select(F.struct("*").alias("doc"), own.alias("own"))
    return tagged.join(chosen, "own", "left_semi").dropDuplicates(["own"]).select("doc.*")
