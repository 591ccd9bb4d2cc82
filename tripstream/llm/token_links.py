"""Which tokens of two tokenizers stand for the same text, and how widely each link holds.

Text is cut before spaces that follow another character, where neither
vocabulary has a token that crosses.  Tokens of both sides are then laid over
each other on the text's bytes: two that overlap are linked.

Documents are taken in segments.  For each pair of tokens a segment has a
compressed bitmap of the documents that link it; how often they do is written
in binary over several planes of the bitmap.  The planes merged by OR and
counted give the pair's documents, which are summed over all segments.  The
sums return to the segments, where the planes weigh them for each document.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.llm.common import stored

# Characters of text in a segment; with more, bitmaps and vocabularies repeat less but arrays grow.
SEGMENT_CHARS = 8_000_000
# The split pattern of the byte-level vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Places where no token of either side crosses: before the last space of a gap, if it is the only one.
CUT = re.compile(r"(?<=[^ ])(?= \S)")
SPACE_MARK = "▁"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if it is visible in Latin-1, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _lengths(tokens: dict[int, bytes]) -> np.ndarray:
    out = np.zeros(max(tokens) + 1, np.int64)
    out[list(tokens)] = [len(t) for t in tokens.values()]
    return out


class ByteTokens:
    """A byte-level BPE vocabulary whose ids follow the order of its merges, from the JSON of a tokenizer file."""

    def __init__(self, file: bytes) -> None:
        held, letters = json.loads(file), _byte_letters()
        special = {t["content"] for t in held["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in held["model"]["vocab"].items() if t not in special}
        self.bytes = {i: t for t, i in ranks.items()}
        self.lengths = _lengths(self.bytes)
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, units: list[str]) -> list[list[int]]:
        return list(map(self.encoding.encode_ordinary, units))


class PieceTokens:
    """A piece vocabulary with byte fallback, which puts a space before each text itself."""

    def __init__(self, file: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        if crossing := next((p for p in pieces if re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p)), None):
            raise ValueError(f"piece {crossing!r} goes on after a space, so text can't be cut there")
        self.bytes = {
            i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)
        }
        self.lengths = _lengths(self.bytes)

    def encode(self, units: list[str]) -> list[list[int]]:
        return self.model.encode([u[1:] for u in units], num_threads=1)


def _glyphs(ids: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Each id in decimal with its separator, as a row of bytes padded with zeros."""
    digits = len(str(ids.max(initial=0)))
    names = np.array([str(i).encode() for i in range(ids.max(initial=0) + 1)], f"S{digits}").view(np.uint8).reshape(-1, digits)
    return np.column_stack([names[ids], after.astype(np.uint8)])


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and for each the list that it comes from."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()), np.repeat(np.arange(len(lists)), sizes)


class Units:
    """Distinct pieces of text, each with its tokens on both sides and how they align."""

    def __init__(self, units: list[str], left: ByteTokens, right: PieceTokens) -> None:
        texts, sides = [u.encode() for u in units], []
        sizes, self.sound = np.fromiter(map(len, texts), np.int64, len(texts)), np.ones(len(units), bool)
        for tokens in (left, right):
            lists = tokens.encode(units)
            ids, owner = _flat(lists)
            if b"".join(map(tokens.bytes.__getitem__, ids.tolist())) != b"".join(texts):
                self.sound &= [b"".join(map(tokens.bytes.__getitem__, own)) == t for own, t in zip(lists, texts, strict=True)]
            self.sound &= np.bincount(owner, tokens.lengths[ids], len(units)) == sizes
            sides.append((ids, owner, tokens.lengths[ids]))
        sides = [[column[self.sound[side[1]]] for column in side] for side in sides]
        ids, owners, ends = ([side[0] for side in sides], [side[1] for side in sides], [np.cumsum(side[2]) for side in sides])
        # Between two neighbouring ends lies what one token of each side shares.
        shared = np.union1d(*ends)
        a, b = (np.searchsorted(e, shared) for e in ends)
        self.pairs, self.owner = ids[0][a] << 32 | ids[1][b], owners[0][a]
        group_ends = np.intersect1d(*ends, assume_unique=True)
        groups = owners[0][np.searchsorted(ends[0], group_ends)]
        self.counts = np.column_stack([np.bincount(x, minlength=len(units)) for x in (*owners, groups, self.owner)])
        self.texts = self._texts(ids, ends, owners, group_ends, len(units))

    @staticmethod
    def _texts(ids: list, ends: list, owners: list, group_ends: np.ndarray, count: int) -> list[bytes]:
        """The aligned groups of each unit, written as ``a1,a2|b1;``."""
        groups = [np.searchsorted(group_ends, e) for e in ends]
        after = [np.where(group_ends[g] == e, ord(last), ord(",")) for g, e, last in zip(groups, ends, "|;", strict=True)]
        order = np.argsort(np.concatenate([groups[0] * 2, groups[1] * 2 + 1]), kind="stable")
        glyphs = _glyphs(np.concatenate(ids), np.concatenate(after))[order]
        sizes = np.bincount(np.concatenate(owners)[order], (glyphs > 0).sum(axis=1), count).astype(np.int64)
        text, stops = glyphs[glyphs > 0].tobytes(), np.cumsum(sizes)
        return [text[e - s : e] for s, e in zip(sizes.tolist(), stops.tolist(), strict=True)]


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(a.tobytes() for a in arrays), 1)


def _planes(place: np.ndarray, doc: np.ndarray, times: np.ndarray, width: int) -> list[bytes]:
    """Bitmaps of documents for each pair: bit k of ``times`` is in plane k.

    Only bytes that aren't zero are kept, as steps from one to the next and values.
    """
    planes = []
    for k in range(int(times.max(initial=0)).bit_length()):
        on = times >> k & 1 == 1
        at, bits = place[on] * width + (doc[on] >> 3), (1 << (doc[on] & 7)).astype(np.uint8)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        planes.append(_pack(np.diff(at[starts], prepend=0).astype("<u4"), np.bitwise_or.reduceat(bits, starts) if len(starts) else bits))
    return planes


def _bitmap(plane: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The places of a plane's bytes, and the bytes."""
    data = zstandard.decompress(plane)
    count = len(data) // 5
    return np.cumsum(np.frombuffer(data, "<u4", count), dtype=np.int64), np.frombuffer(data, np.uint8, count, count * 4)


def documents_of(planes: list[bytes], pairs: int, width: int) -> np.ndarray:
    """In how many documents each pair occurs: all planes merged by OR, and their bits counted."""
    held = [_bitmap(p) for p in planes]
    at, bits = np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    return np.bincount(at[order][starts] // width, np.bitwise_count(np.bitwise_or.reduceat(bits[order], starts)), pairs).astype(np.int64)


def weighed(planes: list[bytes], values: np.ndarray, docs: int, width: int) -> np.ndarray:
    """For each document the sum of its pairs' ``values``, each as often as the document links the pair."""
    total = np.zeros(width * 8)
    for k, plane in enumerate(planes):
        at, bits = _bitmap(plane)
        byte, bit = np.nonzero(np.unpackbits(bits[:, None], axis=1, bitorder="little"))
        total += np.bincount(at[byte] % width * 8 + bit, values[at[byte] // width] * float(1 << k), width * 8)
    return total[:docs].astype(np.int64)


def _segment(name: int, keys: pa.Array, texts: list[str], left: ByteTokens, right: PieceTokens) -> dict:
    seen: dict[str, int] = defaultdict(count().__next__)
    lists = [list(map(seen.__getitem__, CUT.split(" " + t))) if t else [] for t in texts]
    units, docs = Units(list(seen), left, right), len(texts)
    unit, doc = _flat(lists)
    for broken in np.unique(doc[~units.sound[unit]]).tolist():
        lists[broken] = []
    unit, doc = _flat(lists)
    counts = np.column_stack([np.bincount(doc, c[unit], docs) for c in units.counts.T]).astype(np.int64)
    groups = [hashlib.sha256(b"".join(map(units.texts.__getitem__, own))[:-1]).hexdigest() if own else "" for own in lists]

    # Each document's distinct units, then their pairs.
    both, times = np.unique(doc * max(1, len(seen)) + unit, return_counts=True)
    doc, unit = np.divmod(both, max(1, len(seen)))
    pairs, place = np.unique(units.pairs, return_inverse=True)
    size = units.counts[:, 3]
    first = np.cumsum(size) - size
    within = np.arange(size[unit].sum()) - np.repeat(np.cumsum(size[unit]) - size[unit], size[unit])
    key = place[np.repeat(first[unit], size[unit]) + within] * docs + np.repeat(doc, size[unit])
    order = np.argsort(key)
    key, times = key[order], np.repeat(times, size[unit])[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    times = np.add.reduceat(times, starts) if len(starts) else times
    place, doc = np.divmod(key[starts], max(1, docs))
    used, place = np.unique(place, return_inverse=True)
    width = (docs + 7) // 8
    return {
        "segment": pa.array([name], pa.int64()),
        "keys": pa.ListArray.from_arrays(pa.array([0, docs], pa.int32()), keys),
        "counts": pa.array([counts.tobytes()], pa.binary()),
        "groups": pa.array([groups], pa.list_(pa.string())),
        "pairs": pa.array([_pack(pairs[used])], pa.binary()),
        "planes": pa.array([_planes(place, doc, times, width)], pa.list_(pa.binary())),
    }


def _segments(docs: DataFrame, left_file: bytes, right_file: bytes) -> DataFrame:
    """Documents ``(key, text)`` in segments: their counts, the hashes of their groups and the bitmaps of their pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = ByteTokens(left_file), PieceTokens(right_file)
        task, made, keys, texts, chars = TaskContext.get().partitionId() << 32, 0, [], [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                texts.append(batch["text"][row].as_py() or "")
                keys.append(batch["key"].slice(row, 1))
                chars += len(texts[-1]) + 1
                if chars >= SEGMENT_CHARS:
                    yield pa.record_batch(_segment(task | made, pa.concat_arrays(keys), texts, left, right))
                    made, keys, texts, chars = made + 1, [], [], 0
        if texts:
            yield pa.record_batch(_segment(task | made, pa.concat_arrays(keys), texts, left, right))

    kind = docs.schema["key"].dataType.simpleString()
    schema = f"segment long, keys array<{kind}>, counts binary, groups array<string>, pairs binary, planes array<binary>"
    return stored(docs.select("key", "text").mapInArrow(run, schema), "token-segments")


def pair_documents(segments: DataFrame) -> DataFrame:
    """Rows ``(segment, pair, documents)``: in how many documents of a segment two tokens are linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs = np.frombuffer(zstandard.decompress(row["pairs"]), np.int64)
                if len(pairs):
                    documents = documents_of(row["planes"], len(pairs), (row["docs"] + 7) // 8)
                    yield pa.record_batch({"segment": np.full(len(pairs), row["segment"]), "pair": pairs, "documents": documents})

    narrow = segments.select("segment", "pairs", "planes", F.size("keys").alias("docs"))
    return narrow.mapInArrow(run, "segment long, pair long, documents long")


def link_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """How two tokenizers' tokens align in each document ``(key, text)``.

    The arguments name the JSON file of a byte-level BPE tokenizer and the model
    file of a piece tokenizer.  Returns ``key``, the numbers of tokens ``n_a`` and ``n_b``,
    ``n_groups`` (stretches that end with a token on both sides), ``n_links`` (token pairs
    that overlap), ``groups`` (SHA-256 of all groups' ids), ``count_sum`` (over the links, in how many
    documents the two tokens are linked) and ``n_best`` (links for which no other
    partner of the first token has more documents).

    Null and empty texts, and those that the tokens don't spell exactly, have no
    tokens: all numbers are zero and ``groups`` is empty.  Repeated rows count each.
    """
    segments = _segments(docs, Path(byte_vocabulary).read_bytes(), Path(piece_vocabulary).read_bytes())
    parts = pair_documents(segments)
    first = F.shiftright("pair", 32)
    totals = stored(parts.groupBy("pair").agg(F.sum("documents").alias("documents")), "token-pairs")
    most = totals.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    scores = totals.join(most, first == most["first"]).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    returned = parts.select("segment", "pair").join(scores, "pair").select("segment", "pair", "documents", "best")
    kind = docs.schema["key"].dataType.simpleString()

    def score(segment: pa.Table, values: pa.Table) -> pa.Table:
        row = segment.select(["counts", "groups", "planes"]).to_pylist()[0]
        keys = segment["keys"].combine_chunks().values
        order = np.argsort(values["pair"].to_numpy())
        documents, best = (values[c].to_numpy()[order].astype(float) for c in ("documents", "best"))
        counts = np.frombuffer(row["counts"], np.int64).reshape(len(keys), 4)
        width = (len(keys) + 7) // 8
        return pa.table({
            "key": keys, **{name: counts[:, i] for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
            "n_best": weighed(row["planes"], best, len(keys), width),
            "count_sum": weighed(row["planes"], documents, len(keys), width),
            "groups": pa.array(row["groups"], pa.string()),
        })

    schema = f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return segments.groupBy("segment").cogroup(returned.groupBy("segment")).applyInArrow(score, schema)
