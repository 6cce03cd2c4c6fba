"""Find the nearest vectors by cosine with a forest of random-projection trees.

Each tree halves a sample of the vectors again and again, by the plane between
two of them. The planes place every vector in one leaf of each tree. A query
goes down all trees at once: a queue shared by the trees holds the branches not
taken, those whose plane is nearest to the query first, until enough leaves are
found. The vectors of these leaves are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEAREST = 5
#: The planes are fitted to at most this many vectors; all vectors are indexed.
SAMPLE_VECTORS = 20_000
TREES, DEPTH = 4, 7
#: Leaves read for each query, of TREES * 2 ** DEPTH.
VISITED_LEAVES = 288
#: A leaf with more vectors is searched in parts.
PART_VECTORS = 4096


@dataclass
class Forest:
    planes: np.ndarray
    limits: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.ones((len(vectors), len(self.planes)), np.int64)
        for tree, (planes, limits) in enumerate(zip(self.planes, self.limits)):
            for _ in range(DEPTH):
                node = found[:, tree]
                beyond = np.einsum("ij,ij->i", vectors, planes[node]) > limits[node]
                found[:, tree] = 2 * node + beyond
        return found + np.arange(len(self.planes)) * (2 << DEPTH)

    def nearest_leaves(self, vector: np.ndarray, count: int, sizes: dict[int, int], least: int) -> list[int]:
        """The leaves that the vector is in or nearly in, over all trees.

        sizes has the number of different vectors of each leaf that has any;
        others don't count. The search goes on beyond count leaves until those
        of one tree hold `least` vectors, or no leaf is left.
        """
        sides = self.planes @ vector - self.limits
        queue, found = [(0.0, tree, 1) for tree in range(len(self.planes))], []
        held = np.zeros(len(self.planes), np.int64)
        while queue and (len(found) < count or held.max() < least):
            distance, tree, node = heapq.heappop(queue)
            while node < 1 << DEPTH:
                side = sides[tree, node]
                heapq.heappush(queue, (max(distance, abs(side)), tree, 2 * node + (side <= 0)))
                node = 2 * node + (side > 0)
            leaf = tree * (2 << DEPTH) + node
            if leaf in sizes:
                found.append(leaf)
                held[tree] += sizes[leaf]
        return found


def fit_forest(sample: np.ndarray, seed: int = 3) -> Forest:
    random = np.random.default_rng(seed)
    planes = np.zeros((TREES, 1 << DEPTH, sample.shape[1]))
    limits = np.zeros((TREES, 1 << DEPTH))
    for tree in range(TREES):
        nodes = np.ones(len(sample), np.int64)
        for node in range(1, 1 << DEPTH):
            members = np.flatnonzero(nodes == node)
            if len(members) > 1:
                one, other = sample[random.choice(members, 2, replace=False)]
                planes[tree, node] = (one - other) / max(np.linalg.norm(one - other), 1e-12)
                along = sample[members] @ planes[tree, node]
                limits[tree, node] = np.median(along)
                nodes[members] = 2 * node + (along > limits[tree, node])
    return Forest(planes, limits)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether the vector has numbers only, and one other than zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, visited: int = VISITED_LEAVES) -> DataFrame:
    """query_id, rank, vec_id and score: for each query its nearest vectors found, the nearest first.

    Both tables have vec_id and embedding. Vectors that are null, zero or hold
    a null or non-finite number, or of another size than most, take no part.
    A query's own vec_id is no candidate. Ties go to the smaller vec_id;
    repeated rows count once.
    """
    spark = vectors.sparkSession
    good = lambda rows: rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    fields = "query_id long, vec_id long, score double"
    common = good(vectors).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitting = F.size("embedding") == common["size"]
    sample = good(vectors).where(fitting).orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).select("embedding").toPandas()
    forest = spark.sparkContext.broadcast(fit_forest(unit(np.stack(sample["embedding"].to_numpy()))))

    def place(count: int, sizes: dict[int, int]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, 1000):
                    part = batch.slice(first, 1000)
                    read = np.array(part["embedding"].to_pylist(), float)
                    known = forest.value
                    leaves = [known.nearest_leaves(v, count, sizes, nearest + 1) for v in unit(read)] if count else known.leaves(unit(read)).tolist()
                    packed = [vector.tobytes() for vector in read]
                    yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(packed, pa.binary()), pa.array(leaves, pa.list_(pa.int64()))], names=["vec_id", "vector", "leaves"])

        return lambda rows: good(rows).where(fitting).mapInArrow(run, "vec_id long, vector binary, leaves array<long>")

    indexed = place(0, {})(vectors).select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    # At most one row for each leaf.
    filled = indexed.groupBy("leaf").agg(F.count_distinct("vec_id").alias("vectors")).collect()
    asked = place(visited, {row["leaf"]: row["vectors"] for row in filled})(queries).select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    parts = indexed.groupBy("leaf").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts"))
    dealt = indexed.join(parts, "leaf").select("vec_id", "vector", "leaf", F.pmod(F.hash("vec_id"), F.col("parts")).alias("part"))
    sent = asked.join(parts, "leaf").select("vec_id", "vector", "leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def rank(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        read = lambda table: np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(table.num_rows, -1)
        found = []
        if candidates.num_rows and wanted.num_rows:
            ids, rows = candidates["vec_id"].to_numpy(), unit(read(candidates))
            for first in range(0, wanted.num_rows, 256):
                block = wanted.slice(first, 256)
                queries = unit(read(block))
                rough = queries @ rows.T
                for query_id, query, scores in zip(block["vec_id"].to_pylist(), queries, rough):
                    scores[ids == query_id] = -np.inf
                    least = np.partition(scores, -min(nearest, len(scores)))[-min(nearest, len(scores))]
                    # Products of whole blocks round equal vectors unequally: near ties are worked out one by one.
                    close = np.flatnonzero((scores >= least - 1e-9) & np.isfinite(scores))
                    exact = (rows[close] * query).sum(axis=1)
                    best = np.lexsort((ids[close], -exact))[:nearest]
                    found += [(query_id, int(ids[close[i]]), float(exact[i])) for i in best]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    ranked = dealt.groupBy("leaf", "part").cogroup(sent.groupBy("leaf", "part")).applyInArrow(rank, fields)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    different = ranked.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return different.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
