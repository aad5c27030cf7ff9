"""Connected components of a graph, and of the occupied cells of a grid.

Uses the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The steps shorten paths geometrically and never increase the edge count. Each is an
aggregate and a join, so the neighbours of a high-degree node are never collected in one task. Between
passes, each task also collapses its own edges, which quickly resolves most of a graph with good locality.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.combining import null_safe_join
from wakeline.session import materialize, configure_session, scratch_table

# Approximate limit on the edges a task collapses at a time, to bound memory usage.
EDGES_PER_BATCH = 2_000_000


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes - 1` of an in-memory graph with the lowest node id in their component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rewrite edges so each node points directly to the lowest node in its component."""
    endpoints = np.concatenate(
        [batch.column(side).to_numpy() for side in (0, 1) for batch in batches]
    )
    nodes, indexes = np.unique(endpoints, return_inverse=True)
    labels = local_connected_components(len(nodes), *np.split(indexes, 2))
    is_leaf = nodes[labels] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[labels[is_leaf]]})


def _collapse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= EDGES_PER_BATCH:
            yield _to_star_edges(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield _to_star_edges(buffer)


def _collapse_edges(edges: DataFrame) -> DataFrame:
    """Range-partition edges for locality and balance, then collapse them within each partition."""
    partitioned = (
        edges.filter(F.col("node") != F.col("root"))
        .distinct()
        .repartitionByRange("root", "node")
    )
    return materialize(
        partitioned.mapInArrow(_collapse_partition, "node bigint, root bigint")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return null_safe_join(edges, min_roots, ["node"]).select(
        src.alias("node"), F.col("lowest").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return null_safe_join(edges, min_roots, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _is_settled(edges: DataFrame) -> bool:
    """Check for convergence: every node has at most one root, and no root points to another node."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_away", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("points_away").alias("roots"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("roots") > 0) & (F.col("edges") > 1)).isEmpty()


def with_component(nodes: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add `component`, the lowest id in the connected component of `node`.

    Ids must be non-null longs, and `links` is a two-column edge list. An isolated node is its own component.
    """
    configure_session(nodes.sparkSession)
    edges = _collapse_edges(
        links.select(
            F.greatest(*links.columns).alias("node"),
            F.least(*links.columns).alias("root"),
        )
    )
    while not _is_settled(edges):
        # A checkpoint inherits its size estimate, which every self-join squares until the number is
        # large enough to stall query planning. Writing to a table resets the estimate.
        with scratch_table(_small_star(edges)) as star_edges:
            edges = _collapse_edges(_large_star(star_edges))
    labelled = nodes.join(edges.toDF(node, "component"), node, "left")
    return labelled.withColumn("component", F.coalesce("component", node))


def _cell_id(axes: Sequence[str], extent: int) -> Column:
    """Encode a cell's indexes as a single long, in row-major order."""
    packed = F.lit(0).cast("bigint")
    for axis in axes:
        packed = packed * extent + F.col(axis)
    return packed


def with_grid_component(
    cells: DataFrame, axes: Sequence[str], largest_index: int
) -> DataFrame:
    """Add `cell_id` and `component` to distinct cells. Cells are adjacent if no index differs by more than 1.

    Each component takes the id of its lexicographically lowest cell. `largest_index` must bound the
    absolute indexes on all axes but the first.
    """
    extent = 2 * largest_index + 3
    indexed_cells = materialize(cells.withColumn("cell_id", _cell_id(axes, extent)))
    offsets = (
        sum(delta * extent**power for power, delta in enumerate(deltas))
        for deltas in product((-1, 0, 1), repeat=len(axes))
    )
    higher_neighbours = F.array(
        *(F.col("cell_id") + offset for offset in offsets if offset > 0)
    )
    occupied = indexed_cells.select(F.col("cell_id").alias("neighbour"))
    candidate_edges = indexed_cells.select(
        "cell_id", F.explode(higher_neighbours).alias("neighbour")
    )
    return with_component(
        indexed_cells, "cell_id", candidate_edges.join(occupied, "neighbour", "semi")
    )
