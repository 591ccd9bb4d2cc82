"""Near copies among embeddings, found with a forest of random-projection trees.

Trees split the vectors by random directions until leaves are small.  Rows
near a split go to both sides, so close pairs rarely part, and several trees
make up for each other.  All pairs of a leaf are compared; a pair that meets
in several leaves counts in the first.

No split parts a crowd of near copies for long, however large it is.  Crowds are
therefore taken out first: around a pivot, all vectors within half the linking
angle are linked to each other without a comparison.  What lies further out is
compared with the crowd in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.llm.common import stored
from tripstream.llm.components import connected

TREES = 4
# Rows that a leaf should hold.
LEAF = 256
# Most rows of one side that are compared at once; fuller leaves are compared in blocks.
BLOCK = 1024
# Vectors that crowds and splits are fitted on.
SAMPLE = 50_000
# Sampled vectors that make a crowd or place a split, at least.
SEEN = 8
# Half the width of the strip around a split whose rows go both ways, as a share of how far a
# pair at the linking angle is apart on a random direction (one standard deviation).
SPILL = 0.56
# What rounding may add to a cosine.
SLACK = 1e-9


@dataclass(frozen=True)
class Forest:
    """Pivots of crowds, and for each tree its levels of ``(direction, threshold of each node)``."""

    cosine: float
    pivots: np.ndarray
    trees: list[list[tuple[np.ndarray, np.ndarray]]]

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they lie in, ordered by row and leaf."""
        strip = SPILL * math.sqrt(2 * max(0.0, 1 - self.cosine) / max(1, x.shape[1]))
        rows, cells = [], []
        for tree, levels in enumerate(self.trees):
            row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
            for direction, thresholds in levels:
                off = (x @ direction)[row] - thresholds[node]
                left, right = off <= strip, off > -strip
                row, node = np.append(row[left], row[right]), np.append(2 * node[left], 2 * node[right] + 1)
            rows.append(row)
            cells.append(node | tree << 48)
        row, cell = np.concatenate(rows), np.concatenate(cells)
        order = np.lexsort((cell, row))
        return row[order], cell[order]


def _half(cosine: float, times: int = 1) -> float:
    """The cosine of ``times`` halves of the angle with the given cosine."""
    return math.cos(min(math.pi, math.acos(cosine) / 2 * times))


def fit_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Random directions, each node split at the median of the sample in it.

    Nodes too deep to hold enough of the sample use that of an ancestor.
    """
    node, levels = np.zeros(len(sample), np.int64), []
    fine = max(0, int(math.log2(max(1, len(sample) / SEEN))))
    for level in range(depth):
        direction = rng.normal(size=sample.shape[1])
        direction /= np.linalg.norm(direction)
        at = sample @ direction
        known = min(level, fine)
        group = node >> (level - known)
        ordered = at[np.lexsort((at, group))]
        cuts = np.searchsorted(np.sort(group), np.arange((1 << known) + 1))
        middle = ordered[np.minimum((cuts[:-1] + cuts[1:]) // 2, len(at) - 1)]
        thresholds = np.repeat(np.where(cuts[1:] > cuts[:-1], middle, np.median(at)), 1 << (level - known))
        node = 2 * node + (at > thresholds[node])
        levels.append((direction, thresholds))
    return levels


def find_crowds(sample: np.ndarray, cosine: float, least: int, rng: np.random.Generator) -> np.ndarray:
    """Pivots with at least ``least`` of the sample within half the linking angle, none of them within another's."""
    near, block = _half(cosine), max(128, 4 * least)
    node = np.zeros(len(sample), np.int64)
    for direction, thresholds in fit_tree(sample, max(0, int(math.log2(max(1, len(sample) / block)))), rng):
        node = 2 * node + (sample @ direction > thresholds[node])
    found: list[tuple[int, np.ndarray]] = []
    for part in np.split(sample[np.argsort(node)], np.cumsum(np.bincount(node))[:-1]):
        close = part @ part.T >= near
        while len(part) and (counts := close.sum(axis=1)).max() >= least:
            pivot = int(counts.argmax())
            found.append((int(counts[pivot]), part[pivot]))
            rest = ~close[pivot]
            rest[pivot] = False
            part, close = part[rest], close[np.ix_(rest, rest)]
    pivots = np.zeros((0, sample.shape[1]))
    for _, pivot in sorted(found, key=lambda f: -f[0]):
        if not (pivots @ pivot >= near).any():
            pivots = np.vstack([pivots, pivot])
    return pivots


def fit_forest(sample: np.ndarray, rows: int, cosine: float, seed: int = 11) -> Forest:
    """A forest for ``rows`` vectors of length one, of which ``sample`` is a random part."""
    rng = np.random.default_rng(seed)
    pivots = find_crowds(sample, cosine, max(SEEN, math.ceil(LEAF / 2 * len(sample) / max(1, rows))), rng)
    loose = sample[(sample @ pivots.T < _half(cosine)).all(axis=1)]
    depth = max(0, math.ceil(math.log2(max(1, rows * len(loose) / max(1, len(sample)) / LEAF))))
    return Forest(cosine, pivots, [fit_tree(loose, depth, rng) for _ in range(TREES)] if len(loose) else [])


def _unit(batch: pa.RecordBatch) -> np.ndarray:
    x = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
    x = x / np.abs(x).max(axis=1, initial=1e-300, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _first_reached(links: np.ndarray) -> np.ndarray:
    """For each node of a symmetric matrix of links, the first node that it is connected to."""
    low = np.arange(len(links))
    a, b = np.nonzero(links)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def compare(cell: int, rows: np.ndarray, x: np.ndarray, side: np.ndarray, cells: list[np.ndarray], cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row within a leaf, and the first row each is connected to there.

    Two rows link if their cosine is high enough and they share no earlier leaf.
    With rows on both sides, only pairs across count.
    """
    links = x @ x.T >= cosine
    np.fill_diagonal(links, False)
    if side.any():
        links &= side[:, None] != side
    owner = np.repeat(np.arange(len(rows)), [len(c) for c in cells])
    earlier = np.concatenate([*cells, np.zeros(0, np.int64)])
    owner, earlier = owner[earlier < cell], earlier[earlier < cell]
    if len(earlier) and links.any():
        names, place = np.unique(earlier, return_inverse=True)
        held = np.zeros((len(rows), len(names)), np.float32)
        held[owner, place] = 1
        links &= held @ held.T == 0
    return links.sum(axis=1), rows[_first_reached(links)]


def _sampled(vectors: DataFrame) -> tuple[np.ndarray, int]:
    """Vectors with the smallest hashes of their row number, and the number of all."""
    taken = vectors.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).select("vector").toArrow().combine_chunks()
    batches = taken.to_batches()
    return np.concatenate([_unit(b) for b in batches]) if taken.num_rows else np.zeros((0, 1)), vectors.count()


def link_near(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Every row ``(id, vector)`` with its number of links and its component.

    Rows are linked if the cosine of their vectors is at least ``cosine``.
    Returns ``id``, ``n_links`` and ``component_id``, the smallest id that links
    lead to.  A vector that is null, zero or empty, holds null or non-finite
    entries, or has another length than most, links with nothing.  Repeated rows
    and equal vectors link like any others.
    """
    numbered = stored(vectors.select(F.monotonically_increasing_id().alias("row"), "id", "vector"), "vectors")
    usable = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists("vector", lambda c: c != 0)
    sound = numbered.where(usable).select("row", "vector")
    lengths = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    sound = sound.where(F.size("vector") == (lengths["length"] if lengths else 0))
    forest = fit_forest(*_sampled(sound), cosine)

    placed = stored(_placed(sound, forest), "vector-places")
    crowds = placed.where("crowd >= 0").groupBy("crowd").agg(F.count("*").alias("members"), F.min("row").alias("low"))
    within = placed.where("crowd >= 0").join(F.broadcast(crowds), "crowd").select("row", (F.col("members") - 1).alias("links"), "low")
    met = stored(within.union(_met(placed, cosine)), "vector-links")

    roots = connected(met.where("low <> row").select(F.col("row").alias("a"), F.col("low").alias("b")))
    counted = met.groupBy("row").agg(F.sum("links").alias("links"))
    named = (
        numbered.select("row", "id").join(counted, "row", "left").join(roots.withColumnRenamed("node", "row"), "row", "left")
        .select("id", F.coalesce("links", F.lit(0)).alias("n_links"), "row", "root")
    )
    linked = named.where("n_links > 0").withColumn("root", F.coalesce("root", "row"))
    first = linked.groupBy("root").agg(F.min("id").alias("component_id"))
    return linked.join(first, "root").select("id", "n_links", "component_id").union(named.where("n_links = 0").select("id", "n_links", F.col("id").alias("component_id")))


def _placed(sound: DataFrame, forest: Forest) -> DataFrame:
    """Rows with the ``crowd`` they belong to or -1, their ``leaves`` and the crowds ``around`` them (-1 for the first, -2, ...)."""
    inside, around = _half(forest.cosine) + SLACK, _half(forest.cosine, 3) - SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _unit(batch)
            to = x @ forest.pivots.T
            crowd = np.where((to >= inside).any(axis=1), (to >= inside).argmax(axis=1), -1) if len(forest.pivots) else np.full(len(x), -1)
            # Two crowds meet at the earlier one.
            row, near = np.nonzero((to >= around) & ((crowd[:, None] < 0) | (np.arange(len(forest.pivots)) < crowd[:, None])))
            loose = np.flatnonzero(crowd < 0)
            owner, leaf = forest.leaves(x[loose]) if len(loose) and forest.trees else (np.zeros(0, np.int64),) * 2
            lists = [pa.ListArray.from_arrays(np.searchsorted(r, np.arange(len(x) + 1)).astype(np.int32), pa.array(v, pa.int64())) for r, v in ((row, -1 - near), (loose[owner], leaf))]
            yield pa.record_batch({"row": batch["row"], "vector": batch["vector"], "crowd": pa.array(crowd, pa.int64()), "around": lists[0], "leaves": lists[1]})

    kind = sound.schema["vector"].dataType.simpleString()
    return sound.mapInArrow(run, f"row long, vector {kind}, crowd long, around array<bigint>, leaves array<bigint>")


def _met(placed: DataFrame, cosine: float) -> DataFrame:
    """Links that rows have in their leaves, and between crowds and what is near them, as ``(row, links, low)``."""
    none = F.array().cast("array<bigint>")
    in_leaves = placed.select("row", "vector", "leaves", F.explode("leaves").alias("cell"), F.lit(0).alias("side"))
    around = placed.select("row", "vector", none.alias("leaves"), F.explode("around").alias("cell"), F.lit(1).alias("side"))
    crowded = placed.where("crowd >= 0").select("row", "vector", none.alias("leaves"), (-1 - F.col("crowd")).alias("cell"), F.lit(0).alias("side"))
    visited = around.select("cell").distinct()
    rows = in_leaves.union(around).union(crowded.join(visited, "cell", "left_semi").select(around.columns))

    # Blocks of each side; those of a leaf meet each other and themselves, those of a crowd what is near it.
    sizes = rows.groupBy("cell").agg(*(F.ceil(F.count_if(F.col("side") == s) / BLOCK).alias(f"blocks{s}") for s in (0, 1)))
    full = sizes.where("blocks0 > 1 or blocks1 > 1")
    own = F.when(F.col("side") == 0, F.col("blocks0")).otherwise(F.col("blocks1"))
    other = F.when((F.col("side") == 0) & (F.col("cell") < 0), F.col("blocks1")).otherwise(F.col("blocks0"))
    one = F.lit(1).cast("bigint")
    dealt = (
        rows.join(full, "cell", "left")
        .withColumns({"mine": F.pmod(F.xxhash64("row"), F.coalesce(own, one)), "theirs": F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, one) - 1))})
        .withColumns({
            "a": F.when(F.col("cell") >= 0, F.least("mine", "theirs")).when(F.col("side") == 0, F.col("mine")).otherwise(F.col("theirs")),
            "b": F.when(F.col("cell") >= 0, F.greatest("mine", "theirs")).when(F.col("side") == 0, F.col("theirs")).otherwise(F.col("mine")),
        })
        .withColumn("side", F.when(F.col("cell") >= 0, (F.col("mine") > F.col("theirs")).cast("int")).otherwise(F.col("side")))
        .select("cell", "a", "b", "side", "row", "vector", "leaves")
    )

    def linked(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        cell, side, rows = batch["cell"][0].as_py(), batch["side"].to_numpy(), batch["row"].to_numpy()
        across = cell < 0 or batch["a"][0] != batch["b"][0]
        if across and side.min() == side.max():
            return pa.table({"row": rows[:0], "links": rows[:0], "low": rows[:0]})
        cells = [c.values.to_numpy() for c in batch["leaves"]]
        links, low = compare(cell, rows, _unit(batch), side, cells, cosine)
        some = links > 0
        return pa.table({"row": rows[some], "links": links[some], "low": low[some]})

    return dealt.groupBy("cell", "a", "b").applyInArrow(linked, "row long, links long, low long")
