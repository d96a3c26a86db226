"""Tests that approximate statistics stay within their stated error bounds."""

import math

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, pairwise_auc, sorted_rows, run_sql
from widesift.operators import sketches
from widesift.operators.identifiers import unpivot_integer_ids
from widesift.plans import estimates, impressions_sql, screening_sql
from widesift.sources.tables import LONG_TABLES, create_local_df


def numbers_by_feature(data_dir: str) -> dict[str, np.ndarray]:
    query = (
        f"SELECT column_name, list(x) FROM {impressions_sql.FEATURE_CELLS} GROUP BY ALL"
    )
    return {
        name: np.array(x, dtype=float)
        for name, x in sorted_rows(run_sql(query, data_dir))
    }


def assert_rank_within(
    values: np.ndarray, estimate: float, quantile: float, error: float
) -> None:
    values = values[np.isfinite(values)]
    assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + error) * len(values) + 1


def test_approx_distinct_is_within_tolerance_on_edge_cases(spark, odd_dir):
    exact = run_sql(
        "SELECT table_name, column_name, count(raw), count(DISTINCT raw)"
        f" FROM {impressions_sql.unpivot_tables_sql(LONG_TABLES)}"
        " WHERE column_name != 'device' GROUP BY ALL",
        odd_dir,
    )
    estimated = sorted_rows(estimates.approx_distinct_profile(spark, odd_dir))
    for actual, expected in zip(estimated, sorted_rows(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert (
            actual[3] == pytest.approx(expected[3], rel=0.05) and actual[3] <= actual[2]
        )


def test_sketches_stay_within_error_bounds_after_compression(spark):
    df = spark.range(0, 300_000, 1, 6).selectExpr(
        "string(id) AS a", "exp(9 * randn(1)) AS b"
    )
    for row in sketches.approx_distinct(df, ["a", "b"]).collect():
        assert row.approx_distinct == pytest.approx(300_000, rel=0.05)
    df = df.selectExpr("*", "IF(int(a) % 5 < 2, 0, randn(2)) AS sparse", "0 AS zeros")
    values = df.toPandas().astype(float)
    estimated = sketches.approx_quartiles(df, df.columns).collect()
    assert [row.n for row in estimated] == [300_000] * 4
    for row in estimated:
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_rank_within(
                values[row.column_name].to_numpy(), estimate, quantile, 0.001
            )


def test_approx_quartiles_cover_features_with_finite_values(spark, odd_dir):
    values = {
        n: x for n, x in numbers_by_feature(odd_dir).items() if np.isfinite(x).any()
    }
    estimated = estimates.approx_quartiles(spark, odd_dir).collect()
    assert {row.feature for row in estimated} == set(values)
    for feature, n, minimum, *quartiles, maximum in estimated:
        x = values[feature]
        assert (n, minimum, maximum) == (
            np.isfinite(x).sum(),
            np.nanmin(x),
            np.nanmax(x),
        )
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_rank_within(x, estimate, quantile, 0.001)


def test_heavy_hitters_finds_frequent_ids_in_high_cardinality_column(spark):
    ids = spark.range(0, 200_000, 1, 4).selectExpr(
        """CASE WHEN id % 1000 < 333 THEN -1 WHEN id % 1000 < 343 THEN -2
                WHEN id % 1000 < 347 THEN -3 WHEN id % 1000 >= 400 THEN id END AS id2"""
    )
    actual = sketches.heavy_hitters(
        unpivot_integer_ids({"t": ids}, {"t": ["id2"]})
    ).collect()
    counts = {row.id_value: row.approx_rows for row in actual}
    assert counts == pytest.approx({-1: 66_600, -2: 2_000}, abs=500)
    assert {row.n_table_rows for row in actual} == {200_000}


def test_approx_top_ids_reports_hot_offer_and_merchant_keys(spark, odd_dir):
    top_ids = {row[:3] for row in sorted_rows(estimates.approx_top_ids(spark, odd_dir))}
    assert {
        ("train_data", "id3", 1),
        ("card_transactions", "id_merchant", 1),
    } <= top_ids


def test_approx_auc_handles_ties_and_extreme_ranges(spark):
    rng = np.random.default_rng(7)
    labels = (rng.random(12_000) < 0.1).astype(int)
    signal = labels + rng.normal(size=12_000)
    scores = {"wild": np.exp(60 * signal), "tied": np.maximum(signal.round(), 0)}
    df = create_local_df(
        spark, zip(labels, *scores.values()), "label int, wild double, tied double"
    )
    for row in sketches.approx_auc(df, list(scores)).collect():
        exact = pairwise_auc(labels, scores[row.column_name])
        assert row.approx_auc == pytest.approx(exact, abs=0.002)


def test_approx_auc_returns_exact_class_counts(spark, odd_dir):
    exact = {
        row[0]: row for row in sorted_rows(run_sql(screening_sql.ROC_AUC, odd_dir))
    }
    estimated = sorted_rows(estimates.approx_roc_auc(spark, odd_dir))
    assert estimated == [
        pytest.approx(exact[name], abs=0.002) for name in ("f1", "f2", "f3", "f4")
    ]


def test_sampled_profile_approximates_full_table(spark, odd_dir):
    values = numbers_by_feature(odd_dir)
    for row in estimates.sampled_profile(spark, odd_dir, size=500).collect():
        assert row.n_sampled == 500
        assert row.missing_pct == pytest.approx(
            100 * np.isnan(values[row.feature]).mean(), abs=4
        )
        if row.n:
            assert_rank_within(
                values[row.feature], row.median, 0.5, 3 / math.sqrt(row.n)
            )


def test_correlation_screen_is_exact_when_all_rows_are_sampled(spark, odd_dir):
    screened = estimates.sampled_correlation_screen(spark, odd_dir)
    query = f"FROM ({screening_sql.CORRELATION_MATRIX}) WHERE {screening_sql.IS_HIGH_CORRELATION}"
    assert_rows_equal(screened.drop("corr_low", "corr_high"), run_sql(query, odd_dir))
    for pair in screened.collect():
        assert pair.corr_low - 1e-12 <= pair.corr <= pair.corr_high + 1e-12
