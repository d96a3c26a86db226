"""Tests for PCA against NumPy and for point-in-time correctness of impression history features."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.helpers import sorted_rows, run_sql, stored
from widesift.errors import DataError
from widesift.functions.columns import DEFAULT_ROLES
from widesift.operators.components import Reduction
from widesift.plans import history, preparation, preparation_sql
from widesift.sources.tables import TEST, read_table, create_local_df


def test_pca_matches_eigendecomposition_of_training_correlations(
    spark, odd_dir, output
):
    train, test = (
        np.stack(run_sql(query, odd_dir)["features"].to_numpy())
        for query in (
            preparation_sql.PREPARED_TRAINING_ROWS,
            preparation_sql.PREPARED_TEST_ROWS,
        )
    )
    non_constant = np.ptp(train, axis=0) > 0
    train, test = train[:, non_constant], test[:, non_constant]
    eigenvalues, eigenvectors = (
        arr[..., ::-1] for arr in np.linalg.eigh(np.corrcoef(train.T))
    )
    k = 1 + np.argmax(np.cumsum(eigenvalues) >= 0.8 * eigenvalues.sum())

    reduced = preparation.reduce_dimensions(spark, odd_dir, output).toPandas()
    assert set(reduced.n_components) == {k}
    scores = np.stack(reduced.scores[reduced.source == "train"])
    np.testing.assert_allclose(scores.mean(axis=0), 0, atol=1e-8)
    np.testing.assert_allclose(np.cov(scores.T), np.diag(eigenvalues[:k]), atol=1e-8)
    discarded = (
        (test - train.mean(axis=0)) / train.std(axis=0, ddof=1) @ eigenvectors[:, k:]
    )
    residuals = np.sort(reduced.residual[reduced.source == "test"])
    np.testing.assert_allclose(
        residuals, np.sort(np.square(discarded).sum(axis=1)), atol=1e-7
    )
    np.testing.assert_allclose(
        [row["eigenvalue"] for row in stored(output, "components")], eigenvalues
    )

    with pytest.raises(DataError, match="saved features: f13"):
        Reduction.load(spark, output).transform(
            read_table(spark, odd_dir, TEST).drop("f13")
        )


def test_pca_raises_when_all_features_are_constant(spark):
    df = create_local_df(
        spark, [(0.1, "x"), (None, "3"), (0.1, None)], "f1 double, f2 string"
    )
    with pytest.raises(DataError, match="No feature varies"):
        Reduction.fit(df, df.columns)


@pytest.mark.usefixtures("many_slices")
def test_history_uses_only_data_known_strictly_before_impression(spark, output):
    at_9am, at_10am, at_11am = (datetime(2024, 3, 2, hour) for hour in (9, 10, 11))
    timestamps = [at_9am, at_10am, at_11am, datetime(2024, 3, 3), None]
    impressions = create_local_df(
        spark,
        [(i, 7, 1, timestamp) for i, timestamp in enumerate(timestamps)],
        "id1 long, id2 long, id3 long, id4 timestamp_ntz",
    )
    events = create_local_df(
        spark,
        [
            (1, 7, 1, at_9am, at_10am),
            (1, 7, 1, at_10am, None),
            (2, None, 1, at_10am, at_9am),
        ],
        "id_event long, id2 long, id3 long, received_at timestamp_ntz, clicked_at timestamp_ntz",
    )
    fuel_payment = (1, 7, date(2024, 3, 2), Decimal("0.10"), " FUEL")
    payments = create_local_df(
        spark,
        [
            fuel_payment,
            fuel_payment,
            (1, 7, date(2024, 3, 2), Decimal("0.20"), "rail"),
            (2, 7, date(2024, 3, 1), None, None),
        ],
        "id_trans long, id2 long, posted_on date, amount decimal(12,2), industry string",
    )
    offers = create_local_df(spark, [(1, "Fuel ")], "id3 long, industry string")
    train = history.write_with_history(
        impressions, impressions.limit(0), events, payments, offers, output
    )["train"]
    assert sorted_rows(train.select("id1", *DEFAULT_ROLES.features(train))) == [
        (0, 0, 0, 0, 0, 1, 0.0, 0.0),
        (1, 1, 0, 1, 0, 1, 0.0, 0.0),
        (2, 1, 1, 2, 2, 1, 0.0, 0.0),
        (3, 1, 1, 2, 2, 3, 0.3, 0.1),
        (4, 0, 0, 0, 0, 0, 0.0, 0.0),
    ]
