"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample of vectors and then route every vector to one
leaf each.  A query searches all trees through one priority queue, nearest side first,
for a set number of leaves; the vectors in these leaves are compared exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.session import ensure_lineage_dir

NEIGHBOURS = 10
TREES = 8
#: Levels of each tree, which has 2 ** DEPTH leaves.
DEPTH = 7
#: Vectors that the trees are fitted on, the first by a hash of their ids.
SAMPLE_ROWS = 16_384
#: Leaves searched for each query, over all trees together.
LEAVES = 128
#: Vectors of one leaf compared in one task; larger leaves are split by id.
LEAF_ROWS = 20_000


class Forest(NamedTuple):
    """Complete binary trees; the children of node n are 2n + 1 and 2n + 2."""

    directions: np.ndarray  # tree, node, dimension
    limits: np.ndarray  # tree, node


def fit_forest(sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 7) -> Forest:
    """Split the sample at the median along the line between two random vectors of each node."""
    random = np.random.default_rng(seed)
    directions = np.zeros((trees, (1 << depth) - 1, sample.shape[1]))
    limits = np.zeros(directions.shape[:2])
    for tree in range(trees):
        members = [np.arange(len(sample))]
        for node in range(limits.shape[1]):
            own, right = members[node], np.zeros(len(members[node]), bool)
            if len(own):
                a, b = sample[own[random.integers(len(own), size=2)]]
                line = a - b if (a != b).any() else random.normal(size=sample.shape[1])
                directions[tree, node] = line / np.linalg.norm(line)
                along = sample[own] @ directions[tree, node]
                limits[tree, node] = np.median(along)
                right = along > limits[tree, node]
            members += [own[~right], own[right]]
    return Forest(directions, limits)


def route(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector in each tree."""
    leaves = []
    for directions, limits in zip(*forest):
        node = np.zeros(len(vectors), np.int64)
        while len(node) and node[0] < len(limits):
            right = np.einsum("nd,nd->n", vectors, directions[node]) > limits[node]
            node = 2 * node + 1 + right
        leaves.append(node - len(limits))
    return np.stack(leaves, axis=1)


def search(forest: Forest, query: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs nearest to ``query``, best first over all trees."""
    beyond = forest.directions @ query - forest.limits
    nodes, found = beyond.shape[1], []
    queue = [(0.0, tree, 0) for tree in range(len(beyond))]
    while queue and len(found) < leaves:
        far, tree, node = heapq.heappop(queue)
        while node < nodes:
            margin = beyond[tree, node]
            heapq.heappush(queue, (max(far, abs(margin)), tree, 2 * node + 1 + (margin <= 0)))
            node = 2 * node + 1 + (margin > 0)
        found.append((tree, int(node) - nodes))
    return found


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def _nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int):
    """Row of each query, ids and distances of its ``count`` nearest; ties go to the smaller id."""
    for row, query in enumerate(queries):
        distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
        near = np.arange(len(ids))
        if len(ids) > count:
            near = np.flatnonzero(distance <= np.partition(distance, count - 1)[count - 1])
        near = near[np.lexsort((ids[near], distance[near]))[:count]]
        yield np.full(len(near), row), ids[near], distance[near]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS,
                       leaves: int = LEAVES) -> DataFrame:
    """The ``count`` nearest of ``vectors`` (vec_id, embedding) for each row of ``queries``, its own id apart.

    Nearness is Euclidean distance in double precision; ties go to the smaller vec_id.
    Vectors that are null, zero, of another dimension than the rest, or hold a null or
    non-finite component take no part.  Only the ``count`` + 1 smallest ids of equal
    vectors can be among the nearest, so copies beyond them are never compared.
    More ``leaves`` find more of the true neighbours.  Small tables are searched whole.
    """
    spark = vectors.sparkSession
    ensure_lineage_dir(spark)

    def usable(rows: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf) & ~F.isnan(x))
        return rows.select("vec_id", "embedding").where(sound & F.exists("embedding", lambda x: x != 0)).distinct()

    first = Window.partitionBy("embedding").orderBy("vec_id")
    kept = (usable(vectors).withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= count + 1)
            .select("vec_id", "embedding").checkpoint())
    sample = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()["embedding"]
    sizes = np.array([len(x) for x in sample], np.int64)
    width = int(np.bincount(sizes).argmax()) if len(sizes) else 1
    points = _matrix(sample.filter(pa.array(sizes == width)))
    total = kept.count()
    depth = min(DEPTH, max(0, int(math.log2(max(total, 1) / 64)) if total > 64 else 0))
    forest = fit_forest(points, depth=depth)
    parts = -(-total // (LEAF_ROWS << depth)) or 1
    kind = vectors.schema["embedding"].dataType.simpleString()

    def leaves_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = route(forest, _matrix(batch["embedding"]))
            for tree in range(leaf.shape[1]):
                yield pa.record_batch([pa.array(leaf[:, tree] * leaf.shape[1] + tree), batch["vec_id"], batch["embedding"]],
                                      names=["leaf", "vec_id", "embedding"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, query in enumerate(_matrix(batch["embedding"])):
                found = search(forest, query, leaves)
                same = pa.array(np.full(len(found), row))
                yield pa.record_batch([pa.array([leaf * len(forest.limits) + tree for tree, leaf in found], pa.int64()),
                                       batch["query"].take(same), batch["embedding"].take(same)],
                                      names=["leaf", "query", "embedding"])

    def compare(asked: pa.Table, members: pa.Table) -> pa.Table:
        names, found = asked["query"].to_numpy(), []
        if asked.num_rows and members.num_rows:
            found = list(_nearest(_matrix(asked["embedding"]), _matrix(members["embedding"]),
                                  members["vec_id"].to_numpy(), count + 1))
        row, near, distance = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return pa.table({"query": names[row], "vec_id": near, "score": distance.astype(np.float64)})

    asked = usable(queries).where(F.size("embedding") == width)
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    members = (kept.where(F.size("embedding") == width)
               .mapInArrow(leaves_of, f"leaf long, vec_id long, embedding {kind}")
               .withColumn("part", F.pmod("vec_id", F.lit(parts))))
    probes = (distinct.mapInArrow(searched, f"leaf long, query long, embedding {kind}")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))
    found = (probes.groupBy("leaf", "part").cogroup(members.groupBy("leaf", "part"))
             .applyInArrow(compare, "query long, vec_id long, score double").distinct())
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count + 1).drop("rank")
    names = asked.join(distinct, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (names.join(best, "query").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
