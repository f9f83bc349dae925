"""All pairs of embeddings above a cosine threshold, by traversing two cover trees at once."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.components import components

#: Covering radii of the levels of a tree, in radians, each half of the one above.
RADII = (math.pi / 4, math.pi / 8, math.pi / 16)
_BLOCK = 4096
_MOST_CELLS = 4096
_MARGIN = 1e-4
_FOUND = "key long, other long, n long"


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


@dataclass
class _Node:
    """Vectors within ``radius`` of ``center``; a node of the last level has no children."""

    members: np.ndarray
    center: np.ndarray
    radius: float
    children: list[_Node] = field(default_factory=list)


def _grow(vectors: np.ndarray, members: np.ndarray, level: int = 0) -> list[_Node]:
    """Cover the members with centers that are farther apart than the level's radius, and their members in turn."""
    if len(members) == 1:
        return [_Node(members, vectors[members[0]], 0.0)]
    near = (vectors[members] @ vectors[members].T) >= math.cos(RADII[level])
    free, nodes = np.ones(len(members), bool), []
    for i in range(len(members)):
        if free[i]:
            own = np.flatnonzero(near[i] & free)
            free[own] = False
            center = vectors[members[i]]
            radius = float(_angle(vectors[members[own]] @ center).max()) if len(own) > 1 else 0.0
            node = _Node(members[own], center, radius)
            if len(own) > 1 and level + 1 < len(RADII):
                node.children = _grow(vectors, node.members, level + 1)
            nodes.append(node)
    return nodes


class _Links:
    """Counts of linked vectors, and links that connect what is linked."""

    def __init__(self, left: np.ndarray, right: np.ndarray, weights: tuple[np.ndarray, np.ndarray], cosine: float):
        self.vectors, self.weights, self.cosine = (left, right), weights, cosine
        self.counts = (np.zeros(len(left), np.int64), np.zeros(len(right), np.int64))
        self.edges: list[tuple[np.ndarray, np.ndarray]] = []

    def visit(self, a: _Node, b: _Node) -> None:
        apart, reach = float(_angle(a.center @ b.center)), a.radius + b.radius
        limit = math.acos(self.cosine)
        if apart - reach > limit + 1e-6:
            return
        if apart + reach < limit - 1e-6:
            self._add(a.members, b.members, np.ones((1, 1), bool))
        elif a.children and b.children and len(a.members) * len(b.members) > _BLOCK:
            for x in a.children:
                for y in b.children:
                    self.visit(x, y)
        else:
            linked = self.vectors[0][a.members] @ self.vectors[1][b.members].T >= self.cosine
            if linked.any():
                self._add(a.members, b.members, linked)

    def _add(self, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> None:
        if linked.size == 1:
            self.counts[0][left] += self.weights[1][right].sum()
            self.counts[1][right] += self.weights[0][left].sum()
            self.edges += [(left, np.full(len(left), right[0])), (np.full(len(right), left[0]), right)]
            return
        self.counts[0][left] += linked @ self.weights[1][right]
        self.counts[1][right] += self.weights[0][left] @ linked
        fresh = linked.any(axis=1)
        while fresh.any():  # one star per connected part
            start = int(fresh.argmax())
            columns = linked[start]
            while True:
                rows = linked[:, columns].any(axis=1)
                wider = linked[rows].any(axis=0)
                if (wider == columns).all():
                    break
                columns = wider
            fresh &= ~rows
            row, column = left[rows], right[columns]
            anchor = right[int(linked[start].argmax())]
            self.edges += [(row, np.full(len(row), anchor)), (np.full(len(column), left[start]), column)]


def _traverse(block: pa.Table, cosine: float) -> pa.Table:
    """Links between the two sides of a pair of blocks, or inside one block."""
    side = block.column("side").to_numpy()
    keys = block.column("key").to_numpy()
    vectors = _unit(block.column("vector").combine_chunks())
    weights = block.column("n").to_numpy()
    sides = [np.flatnonzero(side == s) for s in np.unique(side)]
    left, right = sides[0], sides[-1]
    links = _Links(vectors[left], vectors[right], (weights[left], weights[right]), cosine)
    trees = [_grow(links.vectors[i], np.arange(len(links.vectors[i]))) for i in range(len(sides))]
    a, b = trees[0], trees[-1]
    reach = [np.array([node.radius for node in tree]) for tree in (a, b)]
    centers = [np.array([node.center for node in tree], np.float32) for tree in (a, b)]
    bound = np.cos(np.minimum(math.acos(cosine) + reach[0] + reach[1].max(), math.pi)) - _MARGIN
    for i, j in np.argwhere(centers[0] @ centers[1].T >= bound[:, None].astype(np.float32)):
        links.visit(a[i], b[j])
    counts = links.counts[0] if len(sides) == 1 else np.concatenate(links.counts)
    names = keys[left] if len(sides) == 1 else np.concatenate([keys[left], keys[right]])
    linked = np.flatnonzero(counts)
    ends = [np.concatenate([np.zeros(0, np.int64), *(edge[s] for edge in links.edges)]) for s in (0, 1)]
    pairs = np.unique(np.stack([keys[left][ends[0]], keys[right][ends[1]]], axis=1), axis=0)
    key = np.concatenate([names[linked], pairs[:, 0]])
    other = pa.array(np.concatenate([names[linked], pairs[:, 1]]))
    return pa.table({"key": key, "other": other, "n": np.concatenate([counts[linked], np.zeros(len(pairs), np.int64)])})


def _blocks(distinct: DataFrame, cosine: float) -> DataFrame:
    """(pair, side, key, vector, n): each vector once for every pair of blocks that may hold a partner.

    The top level of the tree: cells around at most ``_MOST_CELLS`` vectors, each
    with its covering radius.  Cells too far apart for any link are no pair.
    Large cells are cut into blocks of about ``_BLOCK`` vectors.
    """
    spark = distinct.sparkSession
    wanted = min(max(1, distinct.count() // _BLOCK), _MOST_CELLS)
    chosen = distinct.orderBy("key").limit(wanted).select("vector").toArrow().column("vector").combine_chunks()
    centers = spark.sparkContext.broadcast(_unit(chosen))

    def assign(batches):
        for batch in batches:
            near = _unit(batch.column("vector")) @ centers.value.T
            cell = near.argmax(axis=1)
            angle = _angle(near[np.arange(len(near)), cell])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(angle)], [*batch.schema.names, "cell", "angle"])

    placed = distinct.mapInArrow(assign, "key long, vector array<double>, n long, cell long, angle double").checkpoint()
    cells = placed.groupBy("cell").agg(F.max("angle").alias("radius"), F.count(F.lit(1)).alias("size")).orderBy("cell").toPandas()
    own = centers.value[cells["cell"]]
    radius, parts = cells["radius"].to_numpy(), -(-cells["size"].to_numpy() // _BLOCK)
    meet = _angle(own @ own.T) - radius[:, None] - radius <= math.acos(cosine) + 1e-6
    first = np.cumsum(parts) - parts
    rows = []
    for i, cell in enumerate(cells["cell"]):
        partners = np.concatenate([first[j] + np.arange(parts[j]) for j in np.flatnonzero(meet[i])])
        rows.append((int(cell), int(first[i]), int(parts[i]), partners.tolist()))
    table = spark.createDataFrame(rows, "cell long, first long, parts long, partners array<long>")
    block = (F.col("first") + F.pmod(F.xxhash64("key"), F.col("parts"))).alias("side")
    sent = placed.join(F.broadcast(table), "cell").select("key", "vector", "n", block, F.explode("partners").alias("partner"))
    return sent.select(F.struct(F.least("side", "partner").alias("a"), F.greatest("side", "partner").alias("b")).alias("pair"), "side", "key", "vector", "n")


def close_vectors(
    vectors: DataFrame, cosine: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """(vec_id, n_links, component_id): one row per vector.

    Two vectors are linked if their cosine, in double precision, is ``cosine`` or
    more.  ``n_links`` counts the other vectors linked directly; ``component_id`` is
    the smallest vec_id that links reach, itself included.  Vectors that are null,
    empty or zero or hold null or non-finite components link with nothing, and
    neither do vectors of different lengths.  Repeated rows are vectors of their own.

    Equal vectors are one point with a weight.  Points are compared block by
    block: each block is a cover tree whose levels halve their radii, and two trees
    are traversed together.  A pair of nodes is left out if their centers are too far
    apart for their covering radii, and taken whole if they are near enough.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("vector"))).checkpoint()
    points = rows.where("key is not null").groupBy("key").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("n")).checkpoint()

    found = None
    for (size,) in points.select(F.size("vector")).distinct().collect():
        blocks = _blocks(points.where(F.size("vector") == size), cosine)
        own = blocks.groupBy("pair").applyInArrow(lambda block: _traverse(block, cosine), _FOUND)
        found = own if found is None else found.unionByName(own)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = found.checkpoint()
    counts = found.groupBy("key").agg(F.sum("n").alias("linked"))
    groups = components(found.select("key", "other")).toDF("key", "component")
    smallest = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("least")).join(groups, "key", "left")
    smallest = smallest.withColumn("component", F.coalesce("component", "key"))
    names = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = smallest.join(names, "component").join(counts, "key").select("key", "linked", "component_id")
    return rows.join(placed, "key", "left").select(
        "vec_id",
        F.coalesce(F.col("linked") - 1, F.lit(0)).alias("n_links"),
        F.when(F.col("linked").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
