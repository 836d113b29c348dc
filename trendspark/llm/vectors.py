"""Near-duplicate embeddings by a forest of random projection trees.

Every tree splits the vectors again and again by a random direction, near the median where they lie thinnest.
Vectors near a split go to both sides, so close ones seldom part, and
the trees of the forest find what a single one misses. Vectors that share a leaf are compared
to find the groups, and of each leaf only as many links as connect its members are kept. A group larger than
a leaf is seldom whole in one, so links are counted afterwards, among all members of each group: block
against block, and only sums leave a block, so large groups never become pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.components import connected_components
from trendspark.workspace import materialize

# Rows that are compared with all others of a leaf or block at once.
_ROWS_AT_ONCE = 512
# Members of a group that are compared in one piece.
_BLOCK_ROWS = 2048


def _sparse_middle(places: np.ndarray, spill: float) -> tuple[float, float]:
    """Where the middle half of sorted places lies thinnest, and the margin that spills that share, so groups stay whole."""
    reach = max(1, int(len(places) * spill / 2))
    at = np.arange(max(len(places) // 4, reach), min(len(places) * 3 // 4 + 1, len(places) - reach))
    if not len(at):
        return float(np.median(places)), 0.0
    widths = places[at + reach] - places[at - reach]
    best = np.argmax(widths)
    return float(places[at[best] + reach] + places[at[best] - reach]) / 2, float(widths[best]) / 2


@dataclass(frozen=True)
class Forest:
    """Directions by tree and level, and each node's threshold and spill margin in heap order (NaN: a leaf)."""

    directions: np.ndarray
    thresholds: np.ndarray
    margins: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, trees: int, leaf_rows: int, spill: float, seed: int) -> Forest:
        """Split a sample of ``rows`` vectors until a leaf stands for about ``leaf_rows`` of them, or for 16 of the sample."""
        rng = np.random.default_rng(seed)
        least = max(16, leaf_rows * len(sample) / max(rows, 1))
        depth = max(0, int(np.ceil(np.log2(max(1, len(sample) / least)))))
        directions = rng.normal(size=(trees, depth, sample.shape[1]))
        thresholds = np.full((trees, 2 ** (depth + 1)), np.nan)
        margins = np.zeros_like(thresholds)
        for tree in range(trees):
            nodes = {1: np.arange(len(sample))}
            for level in range(depth):
                ahead = {}
                for node, members in nodes.items():
                    if len(members) < 2 * least ** 0.5 or len(members) < 2:
                        continue
                    places = sample[members] @ directions[tree, level]
                    middle, margins[tree, node] = _sparse_middle(np.sort(places), spill)
                    thresholds[tree, node] = middle
                    ahead |= {2 * node: members[places < middle], 2 * node + 1: members[places >= middle]}
                nodes = ahead
        return cls(directions, thresholds, margins)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the leaves they fall into, numbered through all trees."""
        rows_out, leaves_out = [], []
        for tree, (directions, thresholds, margins) in enumerate(zip(self.directions, self.thresholds, self.margins)):
            rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for direction in directions:
                off = (vectors @ direction)[rows] - thresholds[nodes]
                near = np.abs(off) <= margins[nodes]
                done = np.isnan(off)
                right = (off >= 0) | near
                left = (off < 0) | near
                rows = np.concatenate([rows[done], rows[left], rows[right]])
                nodes = np.concatenate([nodes[done], 2 * nodes[left], 2 * nodes[right] + 1])
            rows_out.append(rows)
            leaves_out.append(nodes + tree * thresholds.size)
        return np.concatenate(rows_out), np.concatenate(leaves_out)


def unit_vectors(arrays: pd.Series) -> np.ndarray:
    vectors = np.stack(arrays.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _leaf_roots(leaf: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """The smallest vector that links in this leaf lead to, for each vector with links here."""
    leaf = leaf.sort_values("id", ignore_index=True)
    vectors, ids = unit_vectors(leaf["embedding"]), leaf["id"].to_numpy()
    linked = np.zeros((len(leaf), len(leaf)), bool)
    for i in range(0, len(leaf), _ROWS_AT_ONCE):
        linked[i : i + _ROWS_AT_ONCE] = vectors[i : i + _ROWS_AT_ONCE] @ vectors.T >= least_cosine
    np.fill_diagonal(linked, False)
    keep = linked.any(axis=1)
    linked, ids = linked[np.ix_(keep, keep)], ids[keep]
    root = np.arange(len(ids))
    while len(ids):
        lower = np.array([min(root[i], root[row].min()) for i, row in enumerate(linked)])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    return pd.DataFrame({"id": ids, "root": ids[root]})


def _block_links(blocks: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links of each vector within one block, or with the other of two."""
    vectors, copies = unit_vectors(blocks["embedding"]), blocks["copies"].to_numpy()
    links = np.zeros(len(blocks), np.int64)
    within = blocks["low"].iat[0] == blocks["high"].iat[0]
    first = np.arange(len(blocks)) if within else np.flatnonzero(blocks["block"] == blocks["low"])
    second = first if within else np.flatnonzero(blocks["block"] == blocks["high"])
    for i in range(0, len(first), _ROWS_AT_ONCE):
        rows = first[i : i + _ROWS_AT_ONCE]
        linked = (vectors[rows] @ vectors[second].T >= least_cosine) & (rows[:, None] != second)
        links[rows] += linked @ copies[second]
        if not within:
            links[second] += copies[rows] @ linked
    return pd.DataFrame({"id": blocks["id"], "links": links})


def _count_links(distinct: DataFrame, parts: DataFrame, rows: int, least_cosine: float) -> DataFrame:
    """Links of each vector with all others of its component, as ``linked`` and ``links``."""
    large = parts.groupBy(F.col("component").alias("of")).count().filter(F.col("count") > _BLOCK_ROWS)
    # There are few large components, and one may hold most rows, so their sizes go to every task.
    members = distinct.join(parts, F.col("id") == F.col("node")).join(F.broadcast(large), F.col("component") == F.col("of"), "left")
    blocks = F.coalesce(F.ceil(F.col("count") / _BLOCK_ROWS), F.lit(1)).cast("int")
    # Small components share pools of about a block, below 0 to keep them apart from the large ones.
    pool = -1 - F.pmod(F.xxhash64("component"), F.lit(rows // _BLOCK_ROWS + 1))
    members = members.select("embedding", "id", "copies", F.coalesce("of", pool).alias("pool"), blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))
    pair = lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high"))
    members = members.select("embedding", "id", "copies", "pool", "block", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)).alias("pair"))
    members = members.select("embedding", "id", "copies", "pool", "block", "pair.*")
    counted = members.groupBy("pool", "low", "high").applyInPandas(lambda cell: _block_links(cell, least_cosine), "id long, links long")
    return counted.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links"))


def near_duplicates(
    table: DataFrame, least_cosine: float = 0.9, trees: int = 8, leaf_rows: int = 256, spill: float = 0.05, sample_rows: int = 20_000, seed: int = 11
) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``least_cosine``.

    Reads ``vec_id`` and ``embedding``. The forest is fitted on at most ``sample_rows``
    distinct vectors; all vectors are indexed. Null and zero vectors and those with null,
    infinite or NaN components link with nothing, nor do vectors of other lengths than
    the most common one. Equal vectors are compared once and count as linked.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    vec_id that links lead to) and ``kept`` (the vector is that smallest one).
    """
    table = table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.coalesce(_is_sound(F.col("embedding")), F.lit(False))
    lengths = table.filter(sound).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    sound = sound & (F.size("embedding") == (lengths.n if lengths else 0))
    distinct = materialize(table.filter(sound).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    rows = distinct.count()
    sample = distinct.select("embedding", F.xxhash64("id").alias("h")).orderBy("h").limit(sample_rows).toPandas()
    if not rows:
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    forest = Forest.fit(unit_vectors(sample["embedding"]), rows, trees, leaf_rows, spill, seed)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                row, leaf = forest.leaves(unit_vectors(batch["embedding"]))
                yield batch.iloc[row].assign(leaf=leaf)

    placed = distinct.select("embedding", "id").mapInPandas(place, "embedding array<double>, id long, leaf long")
    found = placed.groupBy("leaf").applyInPandas(lambda leaf: _leaf_roots(leaf, least_cosine), "id long, root long")
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = _count_links(distinct, parts, rows, least_cosine)
    groups = (
        distinct.join(links, F.col("id") == F.col("linked"), "left")
        .join(parts, F.col("id") == F.col("node"), "left")
        .select(F.col("embedding").alias("same"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    return table.join(groups, F.when(sound, F.col("embedding")) == F.col("same"), "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "vec_id")).alias("kept"),
    )


def _is_sound(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)
