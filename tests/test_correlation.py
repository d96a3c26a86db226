"""Tests for pairwise correlation against exact arithmetic and for grouping correlated columns."""

import math
import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.helpers import assert_rows_equal
from widesift.operators.correlation import (
    top_pairs,
    connected_components,
    pairwise_correlation,
    filter_strong_pairs,
)
from widesift.sources.tables import create_local_df


def exact_correlation(xs, ys):
    pairs = [
        (Fraction(x), Fraction(y))
        for x, y in zip(xs, ys)
        if x is not None and y is not None and math.isfinite(x) and math.isfinite(y)
    ]
    n = len(pairs)
    sum_x = sum(x for x, _ in pairs)
    sum_y = sum(y for _, y in pairs)
    scatter_x = n * sum(x * x for x, _ in pairs) - sum_x**2
    scatter_y = n * sum(y * y for _, y in pairs) - sum_y**2
    if not scatter_x or not scatter_y:
        return n, None
    return n, (n * sum(x * y for x, y in pairs) - sum_x * sum_y) / math.sqrt(
        scatter_x * scatter_y
    )


@pytest.mark.parametrize(("partitions", "batch_rows"), [(1, 10_000), (5, 7)])
def test_correlation_matches_exact_result_on_edge_cases(
    spark, configure, partitions, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(6)
    base = [rng.gauss(0, 1) for _ in range(200)]
    sparse_mask = [i % 9 == 0 for i in range(200)]
    columns = {
        "plain": base,
        "far": [1e12 + x + rng.random() for x in base],
        "gappy": [rng.choice([-x, -x, None, math.nan, math.inf]) for x in base],
        "sparse": [x if selected else None for x, selected in zip(base, sparse_mask)],
        "flat_where_sparse": [
            0.1 if selected else x for x, selected in zip(base, sparse_mask)
        ],
        "far_where_sparse": [
            x + 1e9 * selected for x, selected in zip(base, sparse_mask)
        ],
        "constant": [0.1] * 200,
        "single": [5.0, *[None] * 199],
        "empty": [None] * 200,
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{n} double" for n in columns)
    )
    pairs = pairwise_correlation(df.repartition(partitions), df.columns)
    assert_rows_equal(
        pairs.select("col_a", "col_b", "n_pairs", "corr"),
        [
            (a, b, *exact_correlation(columns[a], columns[b]))
            for a, b in combinations(columns, 2)
        ],
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_correlation_preserves_bigint_precision(spark, partitions):
    rng = random.Random(7)
    base = [rng.randrange(3_000) for _ in range(200)]
    columns = {
        "small": [x + rng.randrange(500) for x in base],
        "shifted": [2**62 + x for x in base],
        "narrow": [-(2**63) + x // 100 for x in base],
        "huge_where_sparse": [
            x + (2**63 - 3_000) * (i % 9 == 0) for i, x in enumerate(base)
        ],
        "sparse": [x % 700 if i % 9 == 0 else None for i, x in enumerate(base)],
        "constant": [2**62 + 1_001] * 200,
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{n} bigint" for n in columns)
    )
    pairs = pairwise_correlation(df.repartition(partitions), df.columns)
    assert_rows_equal(
        pairs.select("col_a", "col_b", "n_pairs", "corr"),
        [
            (a, b, *exact_correlation(columns[a], columns[b]))
            for a, b in combinations(columns, 2)
        ],
    )


def test_correlation_is_null_when_square_overflows(spark):
    df = create_local_df(
        spark, [(1e155, 1.0), (0.0, 2.0), (1.0, 4.0)], "a double, b double"
    )
    assert pairwise_correlation(df, ["a", "b"]).first().corr is None


def test_empty_table_still_returns_column_pairs(spark):
    pairs = pairwise_correlation(
        create_local_df(spark, [], "a double, b string"), ["a", "b"]
    )
    assert pairs.collect() == [(0, 1, "a", "b", 0, None)]


def test_filter_strong_pairs_ignores_rounding_error_at_threshold(spark):
    values = [0.7, 0.7000000000000002, -0.7000000000000001, -0.700000001, None]
    pairs = create_local_df(spark, [(value,) for value in values], "corr double")
    assert filter_strong_pairs(pairs).collect() == [(-0.700000001,)]


def test_top_pairs_sorts_by_column_position_or_optionally_by_strength(spark):
    pairs = create_local_df(
        spark,
        [(1, 2, "b", "c", -0.99), (0, 2, "z", "c", 0.8), (0, 1, "z", "b", 0.75)],
        "position_a int, position_b int, col_a string, col_b string, corr double",
    )
    assert_rows_equal(top_pairs(pairs, 2), [(1, "z", "b", 0.75), (2, "z", "c", 0.8)])
    assert_rows_equal(top_pairs(pairs, 1, by_strength=True), [(1, "b", "c", -0.99)])


def test_chained_edges_form_one_component_labelled_by_first_column(spark):
    edges = [("f9", "f12"), ("f10", "f11"), ("f11", "f12")]
    edges_df = create_local_df(spark, edges, "col_a string, col_b string")
    assert connected_components(
        edges_df, ["f8", "f9", "f10", "f11", "f12"]
    ).collect() == [
        ("f8", "f8", 1, 0),
        ("f9", "f9", 4, 1),
        ("f10", "f9", 4, 1),
        ("f11", "f9", 4, 2),
        ("f12", "f9", 4, 2),
    ]
