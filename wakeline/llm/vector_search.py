"""Exact top-k maximum inner product search, with one KD-tree per shard of vectors.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors cause no skew
and neither side is broadcast. Shards are searched in rounds of increasing size. Each round uses the k-th
best score so far as a pruning threshold, so it visits fewer nodes and returns only top-k candidates.

Every block is paired with every shard, so both are large and use the narrowest integer type to limit shuffle size.
"""

import io
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.operators.selection import first_per_key, top_per_key
from wakeline.session import (
    MAX_PARTITIONS,
    materialize,
    create_empty_df,
    configure_session,
)

LEAF_SIZE = 128
# Query batch size per tree traversal, and the minimum block size that justifies the overhead of a task.
QUERIES_AT_A_TIME = 4096
LEAST_BLOCK_QUERIES = 1024
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
# Each round searches this multiple of the shards searched so far, so it expects this multiple of k hits per query.
ROUND_GROWTH_FACTOR = 8
NO_SCORE = np.iinfo(np.int64).min
TREE_SCHEMA = "shard int, tree binary"
HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


class KdTree(NamedTuple):
    """A balanced, array-backed KD-tree. The root is node 1, and node `n` has children `2n` and `2n + 1`."""

    ids: np.ndarray
    points: np.ndarray
    leaf_borders: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def build_tree(
    ids: np.ndarray, points: np.ndarray, leaf_vectors: int = LEAF_SIZE
) -> KdTree:
    """Build a KD-tree with tight bounding boxes, splitting each node at the median of its widest dimension."""
    num_leaves = 1 << ((len(ids) - 1) // max(leaf_vectors, 2)).bit_length()
    lows, highs = np.zeros((2, 2 * num_leaves, points.shape[1]), np.int64)
    indices_by_node = {1: np.arange(len(ids))}
    for node in range(1, 2 * num_leaves):
        node_points = points[indices_by_node[node]]
        lows[node], highs[node] = node_points.min(axis=0), node_points.max(axis=0)
        if node < num_leaves:
            mid = len(node_points) // 2
            order = np.argpartition(
                node_points[:, np.argmax(highs[node] - lows[node])], mid
            )
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = np.split(
                indices_by_node.pop(node)[order], [mid]
            )
    order = np.concatenate(list(indices_by_node.values()))
    return KdTree(
        ids[order],
        points[order],
        np.cumsum([0, *map(len, indices_by_node.values())]),
        lows,
        highs,
    )


class BestFirstSearch:
    """Vectorized best-first search of one KD-tree for a batch of queries.

    `bounds` is each query's priority queue: it holds an upper bound on the inner product within each
    pending node's bounding box. A query finishes when no bound reaches its score threshold in `floors`.
    """

    def __init__(
        self,
        tree: KdTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ):
        self.tree = tree
        self.query_ids = query_ids
        self.queries = queries
        self.floors = thresholds.copy()
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.leaves_opened = 0

        extent = np.abs(np.stack([tree.lows[1], tree.highs[1]]), dtype=float).max(
            axis=0
        )
        max_abs_score = (np.abs(queries, dtype=float) @ extent).max()
        if max_abs_score >= 2**62:
            raise OverflowError("the inner products do not fit in 64 bits")
        # Doubles multiply much faster and represent every integer below 2^53 exactly.
        self.exact_type = float if max_abs_score < 2**52 else np.int64

    def run(self) -> None:
        """Populate `scores` and `ids` with each query's top-k hits in rank order."""
        tree = self.tree
        num_leaves = len(self.tree.leaf_borders) - 1
        bounds = np.full((len(self.queries), 2 * num_leaves), NO_SCORE)
        bounds[:, 1] = np.iinfo(np.int64).max
        rows = np.arange(len(self.queries))
        while len(rows):
            nodes = bounds[rows].argmax(axis=1)
            is_active = bounds[rows, nodes] >= np.maximum(
                self.floors[rows], NO_SCORE + 1
            )
            rows, nodes = rows[is_active], nodes[is_active]
            bounds[rows, nodes] = NO_SCORE

            is_internal = nodes < num_leaves
            queries = self.queries[rows[is_internal]]
            for children in (2 * nodes[is_internal], 2 * nodes[is_internal] + 1):
                best_corner = np.where(
                    queries > 0, tree.highs[children], tree.lows[children]
                )
                bounds[rows[is_internal], children] = np.einsum(
                    "ij,ij->i", queries, best_corner
                )
            if not is_internal.all():
                self._open_leaves(rows[~is_internal], nodes[~is_internal] - num_leaves)

    def _open_leaves(self, rows: np.ndarray, leaves: np.ndarray) -> None:
        self.leaves_opened += len(rows)
        hits = []
        for leaf in np.unique(leaves):
            query_rows = rows[leaves == leaf]
            span = slice(*self.tree.leaf_borders[leaf : leaf + 2])
            scores = np.matmul(
                self.queries[query_rows],
                self.tree.points[span].T,
                dtype=self.exact_type,
            ).astype(np.int64)
            query_idx, point_idx = np.nonzero(scores >= self.floors[query_rows, None])
            hits.append(
                [
                    query_rows[query_idx],
                    self.tree.ids[span][point_idx],
                    scores[query_idx, point_idx],
                ]
            )
        hits = np.hstack(hits)
        self._merge(*hits[:, hits[1] != self.query_ids[hits[0]]])

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.scores.shape[1]
        updated_rows = np.unique(rows)
        rows = np.concatenate([rows, np.repeat(updated_rows, k)])
        ids = np.append(ids, self.ids[updated_rows])
        scores = np.append(scores, self.scores[updated_rows])
        order = np.lexsort([ids, ~scores, rows])
        top_k = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = ids[top_k], scores[top_k]
        self.floors[updated_rows] = np.maximum(
            self.floors[updated_rows], self.scores[updated_rows, -1]
        )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    components = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), dim), components.dtype)
    matrix[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = components
    return matrix


def _index_shard(vectors: pa.Table, dim: int) -> pa.Table:
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **build_tree(
            vectors["vec_id"].to_numpy(), _to_matrix(vectors["vector"], dim)
        )._asdict(),
    )
    return pa.table({"shard": vectors["shard"][:1], "tree": [buffer.getvalue()]})


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    for serialized_tree in shard["tree"].to_pylist():
        tree = KdTree(**np.load(io.BytesIO(serialized_tree)))
        for offset in range(0, len(block), QUERIES_AT_A_TIME):
            batch = block.slice(offset, QUERIES_AT_A_TIME)
            query_ids = batch["query_id"].to_numpy()
            thresholds = batch["floor"].fill_null(NO_SCORE).to_numpy()
            search = BestFirstSearch(
                tree,
                query_ids,
                _to_matrix(batch["vector"], tree.points.shape[1]),
                thresholds,
                k,
            )
            search.run()
            query_idx, rank_idx = np.nonzero(search.scores > NO_SCORE)
            hits.append(
                [
                    query_ids[query_idx],
                    search.ids[query_idx, rank_idx],
                    search.scores[query_idx, rank_idx],
                ]
            )
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def quantize(embedding: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Non-finite components become null."""
    doubles = embedding.cast("array<double>")
    return F.transform(
        doubles, lambda value: F.when(F.abs(value) < math.inf, F.floor(value * scale))
    )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid, deduplicated vectors in the narrowest integer type, their count and their maximum dimension."""
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda value: value.isNotNull())
    )
    deduped_df = materialize(first_per_key(valid_df, ["vec_id"], ["vector"]))
    magnitude = F.greatest(F.array_max("vector"), F.bitwise_not(F.array_min("vector")))
    count, dim, max_magnitude = deduped_df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(magnitude)
    ).first()
    element_type = next(
        name
        for name, bits in INTEGER_BITS.items()
        if (max_magnitude or 0).bit_length() < bits
    )
    return (
        deduped_df.withColumn("vector", F.col("vector").cast(f"array<{element_type}>")),
        count,
        dim or 1,
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_components: int = 1 << 20,
    block_components: int = 1 << 22,
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, excluding the vector with the query's own id.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Returns `query_id`, `rank`
    (1-based), `vec_id` and `score`, with ties broken by lowest id, and fewer rows if there are fewer vectors.
    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the lowest
    vector. Shorter vectors are zero-padded. If either input is empty, so is the result.
    Fails if a score could overflow 64 bits. The shard and block sizes limit memory use without affecting results.
    """
    spark = configure_session(vectors.sparkSession)
    (vectors, vector_count, vector_dim), (queries, query_count, query_dim) = (
        _prepare_vectors(vectors),
        _prepare_vectors(queries),
    )
    dim = max(vector_dim, query_dim)
    num_shards = math.ceil(vector_count * dim / shard_components)
    min_blocks = math.ceil(query_count * dim / block_components)
    top_hits = create_empty_df(spark, StructType.fromDDL(f"{HIT_SCHEMA}, rank int"))

    if num_shards and min_blocks:
        sharded_df = vectors.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
        )
        trees = materialize(
            sharded_df.groupBy("shard").applyInArrow(
                lambda rows: _index_shard(rows, dim), TREE_SCHEMA
            )
        )
        queries = queries.withColumnRenamed("vec_id", "query_id")
        first_shard = 0
        while first_shard < num_shards:
            last_shard = (
                min(max(first_shard * (1 + ROUND_GROWTH_FACTOR), 1), num_shards) - 1
            )
            # Use smaller blocks in rounds with few shards to keep all cores busy.
            cores_per_shard = spark.sparkContext.defaultParallelism // (
                last_shard - first_shard + 1
            )
            num_blocks = max(
                min_blocks, min(cores_per_shard, query_count // LEAST_BLOCK_QUERIES)
            )
            top_hits = _search_shard_range(
                trees, queries, top_hits, (first_shard, last_shard), num_blocks, k
            )
            first_shard = last_shard + 1
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _search_shard_range(
    trees: DataFrame,
    queries: DataFrame,
    best: DataFrame,
    wave: tuple[int, int],
    num_blocks: int,
    k: int,
) -> DataFrame:
    """Search the inclusive shard range `wave` and merge its hits with the current top-k in `best`."""
    thresholds = best.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    query_side = queries.join(thresholds, "query_id", "left").withColumn(
        "block", F.pmod(F.hash("query_id"), F.lit(num_blocks))
    )
    query_side = query_side.withColumn(
        "shard", F.explode(F.sequence(*map(F.lit, wave)))
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    tree_side = trees.filter(F.col("shard").between(*wave)).withColumn(
        "block", block_ids
    )

    # This stage is compute-heavy for its data size, so set the partition count explicitly instead of relying on AQE.
    num_tasks = min((wave[1] - wave[0] + 1) * num_blocks, MAX_PARTITIONS)
    keys = ["shard", "block"]
    query_side, tree_side = (
        side.repartition(num_tasks, *keys).groupBy(*keys)
        for side in (query_side, tree_side)
    )
    new_hits = query_side.cogroup(tree_side).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k), HIT_SCHEMA
    )
    hits = new_hits.union(best.drop("rank"))
    return materialize(
        top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    )
