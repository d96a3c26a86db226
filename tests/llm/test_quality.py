"""Test the ranker against known weights, the threshold against NumPy, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal, pairwise_auc, stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from widesift.llm import jobs, quality
from widesift.llm.quality_features import FEATURES, extract_quality_features
from widesift.sources.tables import create_local_df


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in stored(medium_dir, "labels.parquet")
    }
    rows = jobs.quality_scores(spark, medium_dir).collect()
    assert len(rows) == len(stored(medium_dir, "documents.parquet"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )
    assert (
        pairwise_auc(*zip(*((labels[row.doc_id], row.score) for row in held_out_rows)))
        >= 0.98
    )


def test_ranker_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, len(FEATURES)))
    weights = rng.normal(0, 0.4, len(FEATURES))
    left, right = rng.integers(300, size=(2, 20_000))
    left_wins = (
        rng.logistic(size=len(left)) < (vectors[left] - vectors[right]) @ weights
    )
    pairs = [
        *zip(np.where(left_wins, left, right), np.where(left_wins, right, left)),
        (None, 1),
        (999, 1),
    ]
    features_df = spark.createDataFrame(
        pa.table({"doc_id": range(300), **dict(zip(FEATURES, vectors.T))})
    )
    fitted_weights = quality.fit_ranker(
        features_df, create_local_df(spark, pairs, "winner long, loser long")
    )
    np.testing.assert_allclose(list(fitted_weights.values()), weights, atol=0.06)


def test_threshold_matches_exact_quantile(spark, many_slices):
    strengths = np.random.default_rng(1).integers(-40, 40, 100) / 8
    ranked_df = create_local_df(
        spark, enumerate(strengths), "doc_id long, strength double"
    )
    scores = 1 / (1 + np.exp(np.quantile(strengths, 0.3) - strengths))
    expected = zip(
        range(100),
        strengths.tolist(),
        scores.tolist(),
        (scores >= 0.5).astype(int).tolist(),
    )
    assert_rows_equal(quality.classify_by_quantile(ranked_df, 0.3), list(expected))


def test_features_are_finite_and_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS[1:], "go go go.\ngo go go.\nSTOP # 1", "1", "1 again", ""]
    batch_features = extract_quality_features(pa.array(texts))
    assert np.isfinite(batch_features).all()
    np.testing.assert_allclose(
        batch_features,
        np.vstack([extract_quality_features(pa.array([t])) for t in texts]),
    )
    ratios = dict(zip(FEATURES, batch_features[-4] ** 2))
    expected = {
        "doubled_words": 2 / 9,
        "repeated_lines": 1 / 3,
        "letterless_words": 2 / 9,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    rows = [
        (n, f"{random_text(n, 80)}." if n % 3 else f"BUY{n}!! " * 40) for n in range(30)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(24)]
    labels += [(1, 1), (2, None), (4, 7), (None, 0), (77, 0)]
    rows += [*edge_case_rows(), (50, rows[27][1])]
    scored_rows = quality.classify_quality(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    by_id = {row.doc_id: row for row in scored_rows}
    min_positive_score = min(by_id[n].score for n in (25, 26, 28, 29))
    assert min_positive_score > max(0.5, by_id[24].score, by_id[27].score)
    assert (
        by_id[50].score == by_id[27].score
        and by_id[10_000].score == by_id[10_001].score
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_scores_are_equal_when_a_class_is_missing(spark, rows):
    scored_df = quality.classify_quality(
        make_documents_df(spark, rows), make_labels_df(spark, [(1, 1)])
    )
    assert_rows_equal(scored_df, [(doc_id, 0.0, 0.5, 1) for doc_id, _ in rows])
