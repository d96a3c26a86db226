"""Tests that running totals, quartiles and AUC stay exact when a group spans many partitions."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_rows_equal, pairwise_auc
from widesift.operators.auc import roc_auc
from widesift.operators.cells import unpivot_numeric
from widesift.operators.describe import (
    STATISTICS,
    describe,
    describe_columns,
    histogram,
    merge_moments,
    compute_moments,
    quantile,
    tally,
    with_std,
)
from widesift.operators.ordering import (
    RANGE_ID,
    running_totals,
    running_totals_around,
    with_range_id,
)
from widesift.operators.profile import value_distribution
from widesift.sources.tables import create_local_df

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def rows():
    """Return rows with a skewed group, a null group and small groups, including ties and nulls."""
    rng = random.Random(5)
    groups = rng.choices(["hot", "hot", "hot", None, "a", "b"], k=900)
    values = [
        rng.choice([None, 0.0, round(rng.gauss(0, 9), 1), rng.random()]) for _ in groups
    ]
    return [
        *zip(groups, values, rng.choices([0, 1], k=900)),
        ("single", 3.0, 1),
        ("none", None, 0),
    ]


@pytest.fixture
def table(spark, rows):
    return create_local_df(spark, rows, "g string, value double, label int")


def test_skewed_group_is_split_into_multiple_ranges(table):
    range_rows = with_range_id(tally(table, ["g"]), ["g"], ["value"]).collect()
    sizes = Counter(row[RANGE_ID] for row in range_rows if row.g == "hot")
    assert max(sizes.values()) < sizes.total() / 2


def test_running_totals_match_sequential_count(table, rows):
    totals_df = running_totals(
        tally(table, ["g"]), ["g"], ["value"], {"n": col("weight")}
    )

    def sort_key(value):
        return -math.inf if value is None else value

    expected = [
        (
            group,
            value,
            sum(g == group and sort_key(v) < sort_key(value) for g, v, _ in rows),
            sum(g == group for g, _, _ in rows),
        )
        for group, value in {row[:2] for row in rows}
    ]
    assert_rows_equal(totals_df.select("g", "value", "n_before", "n_total"), expected)


def test_describe_matches_numpy(table, rows):
    expected = [("none", 0, *[None] * 7), ("single", 1, 3.0, None, *[3.0] * 5)]
    for group in ("hot", None, "a", "b"):
        values = [v for g, v, _ in rows if g == group and v is not None]
        stats = [
            np.mean(values),
            np.std(values, ddof=1),
            *np.quantile(values, np.arange(5) / 4),
        ]
        expected.append((group, len(values), *map(float, stats)))
    assert_rows_equal(
        describe(tally(table, ["g"]), ["g"]).select("g", *STATISTICS), expected
    )


def test_moments_include_ranges_without_a_quartile(spark, configure):
    configure("spark.sql.shuffle.partitions", "24")
    values = np.arange(200.0) ** 2
    stats = [values.mean(), values.std(ddof=1), *np.quantile(values, np.arange(5) / 4)]
    summary_df = describe_columns(
        spark.range(200).selectExpr("id * id AS square"), ["square"]
    )
    assert_rows_equal(summary_df.select(*STATISTICS), [(200, *map(float, stats))])


@pytest.mark.parametrize("share", [0, 0.37, 0.5, 1])
def test_quantile_matches_numpy(table, rows, share):
    expected = []
    for group, n_rows in Counter(row[0] for row in rows).items():
        values = [v for g, v, _ in rows if g == group and v is not None]
        expected_quantile = float(np.quantile(values, share)) if values else None
        expected.append((group, n_rows, len(values), expected_quantile))
    assert_rows_equal(quantile(tally(table, ["g"]), ["g"], share), expected)


def test_only_ranges_around_target_position_are_ranked(spark):
    one_row_per_range_df = spark.range(8)
    sums = {"n": lit(1)}
    df = running_totals_around(
        one_row_per_range_df, [], ["id"], sums, (col("n_total") - 1) / 2
    )
    assert_rows_equal(df, [(3, 3, 8), (4, 4, 8)])


def test_quartiles_interpolate_and_std_is_stable_for_large_offsets(spark):
    values = [1.0, 2.0, 3.0, 10.0, None, math.nan, math.inf]
    rows = [
        (value, None if value is None else 1e15 + value, 1.7e9 + 0.1)
        for value in values
    ]
    df = create_local_df(spark, rows, "plain double, shifted double, constant double")
    stats = {row.column_name: row for row in describe_columns(df, df.columns).collect()}
    assert (stats["plain"].q1, stats["plain"].median, stats["plain"].q3) == (
        1.75,
        2.5,
        4.75,
    )
    assert stats["shifted"].std == pytest.approx(stats["plain"].std, abs=1e-9)
    assert (stats["constant"].mean, stats["constant"].std) == (1.7e9 + 0.1, 0.0)


def test_merged_moments_match_direct_computation(table):
    long_df = unpivot_numeric(table, ["value"], keep=["g", "label"])
    merged_df = merge_moments(compute_moments(long_df, ["g", "label"]), ["g"])
    assert_rows_equal(with_std(merged_df), with_std(compute_moments(long_df, ["g"])))


def test_histogram_includes_upper_edge_and_pads_constant_range(spark):
    df = create_local_df(
        spark, [(0, 7, None), (1, 7, None)], "flag int, constant int, empty int"
    )
    bins_df = histogram(unpivot_numeric(df, df.columns))
    assert bins_df.count() == 60
    assert_rows_equal(
        bins_df.filter("n_rows > 0"),
        [
            ("flag", 1, 0.0, 1 / 30, 1),
            ("flag", 30, 29 / 30, 1.0, 1),
            ("constant", 16, 7.0, 211 / 30, 2),
        ],
    )


def test_auc_matches_pairwise_reference(table, rows):
    expected = []
    for group in {row[0] for row in rows}:
        scored = [(label, v) for g, v, label in rows if g == group and v is not None]
        labels = [label for label, _ in scored]
        scores = [v for _, v in scored]
        expected.append(
            (group, labels.count(1), labels.count(0), pairwise_auc(labels, scores))
        )
    assert_rows_equal(roc_auc(table, "value", ["g"]), expected)


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], 0.875),
        ([(0, -0.0), (1, 0.0)], 0.5),
        ([(1, 0.1), (1, 0.9)], None),
        ([], None),
    ],
)
def test_auc_counts_ties_as_half_and_requires_both_classes(spark, scores, expected):
    df = create_local_df(spark, scores, "label int, score double")
    assert roc_auc(df, "score").first().auc == expected


def test_high_cardinality_values_are_ranked_without_gaps(spark):
    df = spark.range(500).selectExpr("IF(id < 100, NULL, string(id % 150)) AS y")
    ranked = sorted(
        value_distribution(df, "y").collect(), key=lambda row: (-row.n_rows, row.y)
    )
    assert [row.value_rank for row in ranked] == list(range(1, 151))
    assert sum(row.pct for row in ranked) == pytest.approx(80)
