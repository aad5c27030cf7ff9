"""Test KD-tree search against brute-force inner product search."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, sort_rows
from tests.support import make_df
from wakeline.llm import vector_search
from wakeline.llm.queries import nearest_embeddings
from wakeline.statements import build_statement

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
        ]
        top_k = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_multi_round_sharded_search_handles_ties_and_skew(spark):
    points = np.random.default_rng(0).integers(-3, 4, (3000, 4)).tolist()
    vectors = [
        (i - 100, [3, 3, -3, 0] if i % 3 == 0 else point)
        for i, point in enumerate(points)
    ]
    vectors_df = documents(spark, vectors, VECTOR_SCHEMA)
    queries = vectors[::50]
    result_df = vector_search.top_inner_products(
        vectors_df, make_df(spark, VECTOR_SCHEMA, queries), 7, 1100, 25 * 4
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(vectors, queries, 7)
    )


@pytest.mark.parametrize(
    "lowest, highest", [(-128, 127), (-129, 128), (-(2**31), 2**31)]
)
def test_components_at_integer_type_boundaries(spark, lowest, highest):
    vectors = list(
        enumerate(
            np.random.default_rng(2).choice([lowest, -1, 0, highest], (300, 5)).tolist()
        )
    )
    queries = [(-1, [-128] * 5), (-2, [127] * 5), (-3, [127, -128, 0, 1, -1])]
    result_df = vector_search.top_inner_products(
        documents(spark, vectors, VECTOR_SCHEMA),
        make_df(spark, VECTOR_SCHEMA, queries),
        9,
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(vectors, queries, 9)
    )


def test_query_block_larger_than_batch_size(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_AT_A_TIME", 16)
    vectors = list(
        enumerate(np.random.default_rng(3).integers(-9, 10, (150, 3)).tolist())
    )
    vectors_df = documents(spark, vectors, VECTOR_SCHEMA)
    result_df = vector_search.top_inner_products(vectors_df, vectors_df, 4)
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(vectors, vectors, 4)
    )


def search(points, queries, lower_bounds, k=3):
    tree = vector_search.build_tree(np.arange(len(points)), points, leaf_vectors=16)
    searcher = vector_search.BestFirstSearch(
        tree, np.full(len(queries), -1), queries, lower_bounds, k
    )
    searcher.run()
    return searcher


def test_bounding_boxes_and_propagated_lower_bounds_prune_leaves():
    rng = np.random.default_rng(1)
    points = rng.integers(-(10**9), 10**9, (4096, 3))
    queries = rng.integers(-(10**9), 10**9, (40, 3))
    baseline = search(points, queries, np.full(40, vector_search.NO_SCORE))
    assert (baseline.scores == np.sort(queries @ points.T)[:, :-4:-1]).all()
    assert baseline.leaves_opened < 0.05 * 40 * 256
    assert (
        search(points, queries, baseline.scores[:, 0] + 1).leaves_opened
        < baseline.leaves_opened
    )
    with pytest.raises(OverflowError):
        search(points * 100, queries, baseline.floors)


def test_handles_edge_case_rows_and_empty_inputs(spark):
    valid_rows = [(0, [1, 2]), (1, [0, 0]), (2, [5]), (3, []), (4, [-1, -1, 9])]
    vectors_df = documents(
        spark,
        [*valid_rows, (0, [1, 2]), (2, [6]), (5, None), (6, [1, None]), (None, [9, 9])],
        VECTOR_SCHEMA,
    )
    result_df = vector_search.top_inner_products(vectors_df, vectors_df, 20)
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(valid_rows, valid_rows, 20)
    )
    assert (
        vector_search.top_inner_products(vectors_df.limit(0), vectors_df, 20).collect()
        == []
    )
    assert (
        vector_search.top_inner_products(vectors_df, vectors_df.limit(0), 20).collect()
        == []
    )


def test_quantize(spark):
    df = make_df(
        spark, "embedding array<float>", [([0.5, -0.001, math.nan, -math.inf, None],)]
    )
    assert df.select(vector_search.quantize(F.col("embedding"), 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, small_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW embeddings AS FROM '{small_dir}/embeddings.parquet'")
    expected = conn.sql(build_statement("nearest_embeddings")).fetchall()
    assert sort_rows(nearest_embeddings(spark, small_dir).collect()) == sort_rows(
        expected
    )
