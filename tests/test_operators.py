"""Tests comparing the skew-safe operators with brute-force results on multi-partition data."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    reference_distance_nm,
    collect_tuples,
)
from wakeline.functions.geo import Point, cartesian_nm
from wakeline.operators import components, sequences
from wakeline.operators.aggregates import group_median, group_mode, most_frequent
from wakeline.operators.components import with_component, with_grid_component
from wakeline.operators.ranking import group_quantiles, with_percent_rank
from wakeline.operators.selection import ascending, filter_contains, filter_optional
from wakeline.operators.sequences import (
    BLOCK_COLUMN,
    split_into_blocks,
    with_window_values,
    number_rows,
    paginate,
)
from wakeline.operators.spheres import join_within

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_percent_rank_puts_nulls_last_and_counts_them(spark):
    df = make_df(
        spark,
        "key string, x double",
        [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", None), ("a", None), ("b", None)],
    )
    ranked_df = with_percent_rank(df, ["key"], F.col("x"), "rank")
    assert sorted(collect_tuples(ranked_df, "key", "rank")) == [
        ("a", 0),
        ("a", 0.25),
        ("a", 0.25),
        ("a", 0.75),
        ("a", 0.75),
        ("b", 0),
    ]


def test_percent_rank_matches_window_function(spark):
    rng = random.Random(3)
    edge_cases = [
        None,
        0.0,
        -0.0,
        7.5,
        7.5,
        5e-324,
        -1e300,
        math.inf,
        -math.inf,
        math.nan,
        1.0,
        math.nextafter(1.0, 0),
    ]
    values = [
        rng.choice(edge_cases) if rng.random() < 0.4 else rng.gauss(0, 1) ** 5
        for _ in range(3000)
    ]
    df = make_df(
        spark,
        "id int, key string, x double",
        [(i, rng.choice(["a", "a", "", None]), x) for i, x in enumerate(values)],
    )
    builtin_rank = F.percent_rank().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("x"))
    )
    ranked_df = with_percent_rank(df, ["key"], F.col("x"), "rank")
    assert sorted(collect_tuples(ranked_df, "id", "rank")) == sorted(
        collect_tuples(df, "id", builtin_rank)
    )


def test_quantiles_match_numpy(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.choice([3.0, rng.uniform(-50, 50)]) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 400)
    }
    df = make_df(
        spark,
        "key int, x double",
        [(key, x) for key, values in groups.items() for x in (*values, None)],
    )
    quantiles_df = group_quantiles(
        df, ["key"], "x", {"low": 0.25, "middle": 0.5, "top": 1.0}
    )
    assert_same_rows(
        quantiles_df,
        [
            (key, *np.quantile(values, [0.25, 0.5, 1]).tolist())
            for key, values in groups.items()
        ],
    )


def test_median_and_mode(spark):
    df = make_df(
        spark,
        "key int, x double",
        [(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0), (1, None), (2, 1.0), (2, 1.01)],
    )
    assert sorted(collect_tuples(group_median(df, ["key"], "x", 2, "median"))) == [
        (1, 2.5),
        (2, 1.01),
    ]
    states_df = make_df(
        spark,
        "key int, x string",
        [(1, "Slight"), (1, "Moderate")] * 2 + [(2, "Slight"), (3, None)],
    )
    modes_df = states_df.groupBy("key").agg(
        most_frequent(F.col("x"), ["Slight", "Moderate"])
    )
    assert sorted(collect_tuples(modes_df)) == [
        (1, "Moderate"),
        (2, "Slight"),
        (3, None),
    ]


def test_row_numbers_are_consecutive_with_skewed_sort_key(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(["same", None, f"name {rng.random()}"]), i) for i in range(2000)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    numbered_df = number_rows(
        make_df(spark, "name string, id int", rows), ascending("name", "id"), "no"
    )
    assert collect_tuples(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("offset", [0, 150_000, 199_999, 300_000])
def test_paginate_handles_any_offset(spark, offset):
    page_df = paginate(spark.range(200_000), [F.desc("id")], 3, offset, "no")
    assert collect_tuples(page_df) == [
        (row_number, 200_000 - row_number)
        for row_number in range(offset + 1, min(offset + 3, 200_000) + 1)
    ]


def test_block_and_partition_counts_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sequences, "ROWS_PER_BLOCK", 100, raising=False)
    blocks_df = split_into_blocks(
        spark.range(4000).selectExpr("id % 400 AS key", "id"), ["key"], ["id"]
    )
    rows = collect_tuples(
        with_window_values(blocks_df, ["key"], ["id"]),
        "id",
        "position",
        BLOCK_COLUMN,
        F.spark_partition_id(),
    )
    assert sorted(row[:2] for row in rows) == [(i, i // 400 + 1) for i in range(4000)]
    assert all(
        np.bincount([row[column] for row in rows]).max() <= 300 for column in (2, 3)
    )


def test_window_values_propagate_across_blocks(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice("aaaaaabc"), i, i if rng.random() < 0.002 else None)
        for i in range(3000)
    ]
    blocks_df = split_into_blocks(
        make_df(spark, "key string, id int, x int", rows), ["key"], ["id"]
    )
    assert blocks_df.filter("key = 'a'").select(BLOCK_COLUMN).distinct().count() > 3

    result_df = with_window_values(
        blocks_df,
        ["key"],
        ["id"],
        before={"last": F.col("x")},
        after={"next": F.col("x")},
    )
    key_window = Window.partitionBy("key").orderBy("id")
    expected = collect_tuples(
        blocks_df,
        "id",
        F.last("x", True).over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("x", True).over(key_window.rowsBetween(1, Window.unboundedFollowing)),
        F.row_number().over(key_window),
        F.count("*").over(Window.partitionBy("key")),
    )
    assert_same_rows(
        result_df.select("id", "last", "next", "position", "sequence_length"), expected
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges + edges[::-1]:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def test_connected_components_for_chain_star_and_isolated_nodes(spark, monkeypatch):
    def spy_convergence_check(edges_df, original_check=components._is_settled):
        size_estimates.append(
            int(
                str(
                    edges_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
                )
            )
        )
        return original_check(edges_df)

    size_estimates = []
    monkeypatch.setattr(components, "_is_settled", spy_convergence_check)
    rng = random.Random(7)
    nodes = rng.sample(range(-5000, 5000), 1500)
    chain_nodes = nodes[:600]
    star_nodes = nodes[600:1100]
    other_nodes = nodes[1100:]
    edges = (
        list(zip(chain_nodes, chain_nodes[1:]))
        + [(max(star_nodes), node) for node in star_nodes] * 2
    )
    edges += [tuple(rng.sample(other_nodes, 2)) for _ in range(150)]
    components_df = with_component(
        make_df(spark, "id bigint", zip(nodes)),
        "id",
        make_df(spark, "a bigint, b bigint", edges),
    )
    assert dict(collect_tuples(components_df)) == reference_connected_components(
        nodes, edges
    )
    # Size estimates that compound across iterations would stall the query planner on a larger graph.
    assert len(size_estimates) > 4 and max(size_estimates) < 10**20


def test_grid_components_connect_diagonally_without_wraparound(spark):
    rng = random.Random(8)
    cells = sorted(
        {(0, 9), (1, -9)}
        | {(rng.randint(-9, 9), rng.randint(-9, 9)) for _ in range(110)}
    )
    edges = [
        (a, b)
        for a, b in combinations(cells, 2)
        if abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1
    ]
    rows = with_grid_component(
        make_df(spark, "y int, x int", cells), ["y", "x"], largest_index=9
    ).collect()
    cells_by_id = {row.cell_id: (row.y, row.x) for row in rows}
    assert {
        (row.y, row.x): cells_by_id[row.component] for row in rows
    } == reference_connected_components(cells, edges)


def test_distance_join_near_pole_and_across_antimeridian(spark):
    rng = random.Random(9)
    points = [(rng.uniform(89.97, 90), rng.uniform(-180, 180)) for _ in range(100)]
    points += [
        (rng.uniform(-0.02, 0.02), rng.choice((-1, 1)) * rng.uniform(179.98, 180))
        for _ in range(100)
    ]
    df = make_df(
        spark,
        "id int, latitude double, longitude double",
        [(i, *point) for i, point in enumerate(points)],
    )
    xyz_df = df.select("id", cartesian_nm(Point.of()))
    pairs_df = join_within(
        xyz_df.toDF("a", "here"), "here", xyz_df.toDF("b", "there"), "there", [], 0.5
    ).filter("a < b")
    expected = [
        (a, b)
        for a, b in combinations(range(200), 2)
        if reference_distance_nm(points[a], points[b]) <= 0.5
    ]
    assert len(expected) > 500
    assert sorted(collect_tuples(pairs_df, "a", "b")) == expected


def test_optional_filters(spark):
    df = make_df(
        spark,
        "kind string, bow boolean, year int",
        [("a", True, 2020), ("b", False, 2021), ("b", None, None)],
    )
    assert filter_optional(df, kind="", bow=None, year=(0, None)).count() == 3
    assert collect_tuples(filter_optional(df, bow=False), "year") == [(2021,)]
    assert collect_tuples(filter_optional(df, year=(0, 2020)), "year") == [(2020,)]
    # Simulated SQL injection attempt.
    assert filter_optional(df, kind="a' OR '1'='1").count() == 0


@pytest.mark.parametrize(
    ("search", "matches"), [("", 2), ("SEA", 1), ("n%n s_a", 1), ("\\", 1), ("'", 0)]
)
def test_search_text_is_treated_only_as_like_pattern(spark, search, matches):
    df = make_df(spark, "region string", [("Norwegian Sea",), ("back\\slash",)])
    assert filter_contains(df, "region", search).count() == matches


def test_group_mode_supports_arbitrary_values(spark):
    rows = [
        ("a", 2.5),
        ("a", 2.5),
        ("a", 1.0),
        ("a", None),
        ("a", None),
        ("a", None),
        (None, 9.0),
        (None, 8.0),
    ]
    modes_df = group_mode(
        make_df(spark, "key string, value double", [*rows, ("b", None)]),
        ["key"],
        "value",
        "mode",
    )
    assert_same_rows(modes_df, [("a", 2.5), (None, 8.0), ("b", None)])
