"""Tests for preparation job outputs not covered by the SQL comparison tests."""

import math

import pytest

from tests.helpers import assert_rows_equal, sorted_rows, run_sql, stored
from widesift.errors import DataError
from widesift.operators.labels import VALIDATION_COLUMNS
from widesift.operators.preprocessing import Preprocessor
from widesift.plans import preparation, preparation_sql, profiling_sql
from widesift.sources.tables import TEST, TRAIN, read_table, create_local_df

RETAINED_FEATURES = [
    "f1",
    "f2",
    "f3",
    "f4",
    "f13",
    "f14",
    "f61",
    "f85",
    "f199",
    "f315",
    "f318",
    "f363",
    "f366",
]


def test_integer_column_median_can_be_fractional(spark):
    rows = [(1, "x"), (2, None), (3, "inf"), (10, ""), (None, "NaN")]
    df = create_local_df(spark, rows, "f1 int, f2 string")
    preprocessor = Preprocessor.fit(df, df.columns)
    assert preprocessor.medians == {"f1": 2.5}
    assert preprocessor.transform(df).collect()[-2:] == [([10.0], 0), ([2.5], 1)]


def test_preprocessor_round_trip_preserves_order_and_precision(spark, output):
    Preprocessor({"old": 1.0}).save(spark, output)
    medians = {"f10": 0.1 + 0.2, "f9": -1e-300, "f11": 1.7e9}
    Preprocessor(medians).save(spark, output)
    assert list(Preprocessor.load(spark, output).medians.items()) == list(
        medians.items()
    )


def test_transform_raises_on_missing_saved_feature(spark, odd_dir):
    incomplete_df = read_table(spark, odd_dir, TEST).drop("f13")
    with pytest.raises(DataError, match="saved features: f13"):
        Preprocessor({"f1": 0.0, "f13": 0.0}).transform(incomplete_df)


def test_prepare_features_writes_reports(spark, odd_dir, output):
    preparation.prepare_features(spark, odd_dir, output)
    assert Preprocessor.load(spark, output).features == RETAINED_FEATURES
    class_counts = run_sql(profiling_sql.CLASS_DISTRIBUTION, odd_dir)
    assert_rows_equal(stored(output, "class_distribution"), class_counts)
    stages = sorted_rows(run_sql(preparation_sql.MISSING_CELLS, odd_dir))
    expected = [
        (stage, n_cols, 16 - n_cols, missing) for stage, n_cols, _, missing, _ in stages
    ]
    assert_rows_equal(stored(output, "preparation_counts"), expected)


def test_imputed_columns_match_prepared_values(spark, odd_dir):
    imputed_df = preparation.impute_median(spark, odd_dir)
    assert imputed_df.columns == ["id1", "y", *RETAINED_FEATURES]
    prepared = sorted_rows(run_sql(preparation_sql.PREPARED_TRAINING_ROWS, odd_dir))
    assert_rows_equal(
        imputed_df.drop("y"), [(key, *features) for key, _, features in prepared]
    )


def test_drop_empty_columns_keeps_all_rows_and_only_retained_features(
    spark, odd_dir, output
):
    status_rows = preparation.drop_empty_columns(spark, odd_dir, output).collect()
    cleaned = stored(output, "cleaned")
    assert len(cleaned) == read_table(spark, odd_dir, TRAIN).count()
    assert list(cleaned[0]) == [
        "id1",
        "id2",
        "id3",
        "id4",
        "id5",
        "y",
        *RETAINED_FEATURES,
    ]
    for feature, n_numeric, _, _ in status_rows:
        values = [row[feature] for row in cleaned if row.get(feature) is not None]
        assert len(values) == n_numeric and all(map(math.isfinite, values))


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, odd_dir, output):
    df = read_table(spark, odd_dir, TRAIN)
    quarantined = sorted_rows(
        preparation.quarantine_faulty_rows(df, output).drop(*VALIDATION_COLUMNS)
    )
    accepted = sorted_rows(stored(output, "rows", "row_status=accepted"))
    assert_rows_equal(accepted + quarantined, df)
    [summary] = stored(output, "verdict")
    assert (summary["n_accepted"], summary["both_classes_remain"]) == (
        len(accepted),
        True,
    )


def test_validation_summary_flags_fully_quarantined_class(spark, output):
    df = create_local_df(
        spark, [(1, "0", "x"), (2, "1", "1e999")], "id1 int, y string, f1 string"
    )
    quarantined_df = preparation.quarantine_faulty_rows(df, output)
    assert quarantined_df.collect() == [(2, "1", "1e999", None, 1, "f1")]
    assert sorted_rows(stored(output, "verdict")) == [(1, 1, 1, 0, False)]
