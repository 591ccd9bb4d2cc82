"""Documents packed into blocks, and questions from blocks to the whole corpus.

A block holds about two megabytes of text, so work on it can be vectorised.  To
ask what the corpus knows about its keys (hashes of words, of text pieces), a
block sends each distinct key once.  Keys are grouped by their leading bits,
summed over all blocks, and the sums return to the blocks in key order.
However often a key occurs, it costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.llm.common import stored

# With two megabytes, arrays of eight bytes for each byte of text are small enough for memory to be reused.
BLOCK_BYTES = 2_000_000
# Keys have 56 bits: the chance that two of a billion distinct ones meet is one in a hundred million each.
KEY_BITS = 56
# Text whose keys meet in one group.
GROUP_BYTES = 16_000_000


def pack(docs: DataFrame) -> DataFrame:
    """Blocks ``(block, part, docs, text)`` of the documents ``(part, doc, text)``, written to shared storage.

    A block holds documents of one ``part``.  ``docs`` lists their ``doc``
    columns, ``text`` the compressed bytes of their texts, each followed by a
    line break.  Null texts count as empty.
    """
    inner = docs.schema["doc"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        waiting: dict[int, tuple[list, list[bytes]]] = {}

        def block(part: int) -> pa.RecordBatch:
            nonlocal made
            own, texts = waiting.pop(part)
            made += 1
            return pa.record_batch({
                "block": pa.array([task << 32 | made], pa.int64()),
                "part": pa.array([part], pa.int32()),
                "docs": pa.array([own], pa.list_(kind)),
                "ends": pa.array([np.cumsum([len(t) + 1 for t in texts]).tolist()], pa.list_(pa.int64())),
                "text": pa.array([zstandard.compress(b"\n".join(texts) + b"\n", 3)], pa.binary()),
            })

        sizes: dict[int, int] = {}
        for batch in batches:
            kind = batch["doc"].type
            for part, doc, text in zip(batch["part"].to_pylist(), batch["doc"].to_pylist(), batch["text"], strict=True):
                own, texts = waiting.setdefault(part, ([], []))
                own.append(doc)
                texts.append((text.as_py() or "").encode())
                sizes[part] = sizes.get(part, 0) + len(texts[-1]) + 1
                if sizes[part] >= BLOCK_BYTES:
                    sizes[part] = 0
                    yield block(part)
        for part in list(waiting):
            yield block(part)

    schema = f"block long, part int, docs array<{inner.simpleString()}>, ends array<bigint>, text binary"
    return stored(docs.select("part", "doc", "text").mapInArrow(run, schema), "text-blocks")


def unpack(block: pa.RecordBatch | pa.Table, row: int = 0) -> tuple[list, np.ndarray, bytes]:
    """The ``doc`` values, the end of each text with its line break, and the joined texts."""
    return block["docs"][row].as_py(), np.array(block["ends"][row].as_py(), np.int64), zstandard.decompress(block["text"][row].as_py())


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers as compressed byte planes, which suits small ones and small steps."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def _restored(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def ask(
    blocks: DataFrame, keys_of: Callable[[list, np.ndarray, bytes], tuple[np.ndarray, np.ndarray]],
    summary: Callable[[np.ndarray, np.ndarray], list[int]] | None = None,
) -> DataFrame:
    """Replies ``(block, bucket, totals)`` to the keys of all blocks, written to shared storage.

    ``keys_of`` gives a block's distinct keys in order and a row of counts for
    each.  ``answers`` reads the totals back.  ``summary`` may condense each
    group's keys and totals to a few numbers, kept as rows of block -1.
    """
    count = blocks.count()
    buckets = 1 << max(0, (count * BLOCK_BYTES // GROUP_BYTES).bit_length())
    shift = np.uint64(KEY_BITS - (buckets.bit_length() - 1))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, counts = keys_of(*unpack(batch, row))
                group = (keys >> shift).astype(np.int64)
                cuts = np.flatnonzero(np.diff(group, prepend=-1))
                parts = list(zip(cuts, np.append(cuts[1:], len(keys)), strict=True)) if len(keys) else []
                yield pa.record_batch({
                    "bucket": pa.array([int(group[a]) for a, _ in parts], pa.int32()),
                    "block": pa.array([batch["block"][row].as_py()] * len(parts), pa.int64()),
                    "keys": pa.array([_squeezed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
                    "counts": pa.array([_squeezed(counts[a:b].astype("<u4").ravel()) for a, b in parts], pa.binary()),
                })

    def reply(table: pa.Table) -> pa.Table:
        own = [np.cumsum(_restored(k.as_py(), "<u8"), dtype=np.uint64) for k in table["keys"]]
        counts = np.concatenate([_restored(c.as_py(), "<u4").reshape(len(k), -1) for c, k in zip(table["counts"], own, strict=True)])
        distinct, place = np.unique(np.concatenate(own), return_inverse=True)
        totals = np.column_stack([np.bincount(place, c) for c in counts.T]).astype("<u8")
        ends = np.cumsum([len(k) for k in own])
        replies = [_squeezed(totals[place[e - len(k) : e]].ravel()) for e, k in zip(ends, own, strict=True)]
        names = table["block"].to_pylist()
        if summary:
            names.append(-1)
            replies.append(np.array(summary(distinct, totals), "<i8").tobytes())
        return pa.table({
            "block": pa.array(names, pa.int64()),
            "bucket": pa.array([table["bucket"][0].as_py()] * len(names), pa.int32()),
            "totals": pa.array(replies, pa.binary()),
        })

    sent = blocks.mapInArrow(send, "bucket int, block long, keys binary, counts binary")
    return stored(sent.groupBy("bucket").applyInArrow(reply, "block long, bucket int, totals binary"), "corpus-replies")


def answers(replies: pa.Table, columns: int) -> np.ndarray:
    """A block's totals, one row for each of its distinct keys in order."""
    held = sorted(zip(replies["bucket"].to_pylist(), replies["totals"].to_pylist(), strict=True))
    return np.concatenate([np.zeros((0, columns), "<u8"), *[_restored(t, "<u8").reshape(-1, columns) for _, t in held]])


def summaries(replies: DataFrame) -> np.ndarray:
    """The sum of what ``summary`` gave for every group of keys."""
    rows = replies.where(F.col("block") == -1).select("totals")
    return sum((np.frombuffer(r[0], "<i8") for r in rows.toLocalIterator()), np.zeros(1, np.int64))


def byte_codes(seed: int) -> np.ndarray:
    """A random 64-bit number for each byte value, the same in every task."""
    return np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64, endpoint=False)


def scatter(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit hashes and keep as many as keys have."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)) >> np.uint64(64 - KEY_BITS)
