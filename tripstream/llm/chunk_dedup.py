"""Repeated passages found by content-defined chunks.

A rolling gear hash of the last bytes decides where a chunk ends, so the same
passage is cut the same way wherever it stands.  Chunks are compared by
digest; the first occurrence stays, and later ones that join to a passage of
some length are reported.  Texts too short for a passage are compared as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstream.llm.blocks import KEY_BITS, answers, ask, byte_codes, pack, unpack

# A chunk ends where these bits of the gear hash are zero: every 16 bytes on average.
END_MASK = 0b1111 << 4
# How many bytes the highest of these bits depends on.
GEAR_BYTES = 8
LEAST_CHUNK = 8
# One word over and over may never end a chunk.  This size is odd, so such text is cut at all its phases.
MOST_CHUNK = 61
# What whole chunks must cover.  The passage itself reaches further on either side, by some 20 bytes on average.
LEAST_PASSAGE = 48


def chunk_edges(ends: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all chunks; a text's last chunk ends before its line break."""
    gear, width = (byte_codes(3) >> np.uint64(32)).astype(np.uint32)[text], 1
    while width < GEAR_BYTES:
        gear[width:] = gear[width:] + (gear[:-width] << np.uint32(width))
        width *= 2
    cuts = np.flatnonzero(gear & np.uint32(END_MASK) == 0) + 1
    begins = np.append(0, ends[:-1])
    # The hash must have seen only bytes of this text, and chunks have a least size whatever came before.
    own = cuts - begins[np.minimum(np.searchsorted(ends, cuts, side="right"), len(ends) - 1)] >= GEAR_BYTES
    cuts = cuts[own & (np.diff(cuts, prepend=-LEAST_CHUNK) >= LEAST_CHUNK)]
    # Short texts stay whole.
    cuts = cuts[(ends - begins)[np.minimum(np.searchsorted(ends, cuts), len(ends) - 1)] > LEAST_PASSAGE]
    edges = np.unique(np.concatenate([begins, cuts, ends]))
    extra = (np.diff(edges) - 1) // MOST_CHUNK * np.isin(edges[:-1], begins[ends - begins <= LEAST_PASSAGE], invert=True)
    within = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    edges = np.sort(np.append(edges, np.repeat(edges[:-1], extra) + within * MOST_CHUNK))
    starts, stops = edges[:-1], edges[1:].copy()
    stops[np.isin(stops, ends)] -= 1
    return starts[stops > starts], stops[stops > starts]


def _whole(ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which chunks are the whole of a short text."""
    doc = np.searchsorted(ends, starts, side="right")
    return np.diff(ends, prepend=0)[doc] <= LEAST_PASSAGE


def _digests(text: bytes, ends: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    """Digests of chunks; whole texts are only equal to whole texts."""
    seeds = _whole(ends, starts).astype(int).tolist()
    return [xxhash.xxh3_128_digest(text[a:b], seed) for a, b, seed in zip(starts.tolist(), stops.tolist(), seeds, strict=True)]


def _keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">u8")[::2].astype(np.uint64) >> np.uint64(64 - KEY_BITS)


def _count(docs: list, ends: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(_keys(_digests(text, ends, *chunk_edges(ends, np.frombuffer(text, np.uint8)))), return_counts=True)
    return keys, counts[:, None]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage that an earlier document has: ``doc_id``, ``start`` and ``end`` in bytes, and ``first_doc_id``.

    ``docs`` has ``doc_id`` and ``text``.  Earlier means a smaller id; of rows
    with one id any may count as the earlier, and rows without an id come last.
    ``first_doc_id`` is the smallest id that any part of the passage was first
    seen in.  Passages start and end with a chunk.  Those within one text aren't
    counted.  Null, empty and unrepeated texts give no rows.
    """
    blocks = pack(docs.select(F.struct("doc_id").alias("doc"), F.lit(0).alias("part"), "text"))
    replies = ask(blocks, _count)

    def repeated(block: pa.Table, reply: pa.Table) -> pa.Table:
        own, ends, text = unpack(block)
        starts, stops = chunk_edges(ends, np.frombuffer(text, np.uint8))
        digests = _digests(text, ends, starts, stops)
        _, place = np.unique(_keys(digests), return_inverse=True)
        at = np.flatnonzero((answers(reply, 1)[:, 0] > 1)[place])
        doc = np.searchsorted(ends, starts[at], side="right")
        begins = np.append(0, ends[:-1])[doc]
        return pa.table({
            "digest": pa.array([digests[i] for i in at.tolist()], pa.binary()),
            "doc_id": pa.array([own[i]["doc_id"] for i in doc.tolist()], pa.int64()),
            "row": block["block"][0].as_py() * (1 << 20) + doc,
            "start": starts[at] - begins,
            "end": stops[at] - begins,
            "whole": _whole(ends, starts[at]),
        })

    schema = "digest binary, doc_id long, row long, start long, end long, whole boolean"
    chunks = blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(repeated, schema)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "start")
    placed = chunks.withColumn("place", place)
    first = placed.groupBy("digest").agg(F.min("place").alias("first"))
    later = placed.join(first, "digest").where("place > first and row <> first.row")

    in_text = Window.partitionBy("doc_id", "row").orderBy("start")
    opens = F.coalesce(F.lag("end").over(in_text) < F.col("start"), F.lit(True)).cast("int")
    joined = later.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(in_text))
    passages = joined.groupBy("doc_id", "row", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first.doc_id").alias("first_doc_id"), F.bool_or("whole").alias("whole")
    )
    return passages.where(F.col("whole") | (F.col("end") - F.col("start") >= LEAST_PASSAGE)).select("doc_id", "start", "end", "first_doc_id")
