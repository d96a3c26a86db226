"""Tests that concurrent model fits are limited by the cluster memory their cached rows need."""

import time
from threading import Lock

import pytest

from widesift.learning import classifiers
from widesift.learning.examples import FIT_CELLS_SETTING, Examples
from widesift.learning.settings import Settings
from widesift.operators.preprocessing import Preprocessor
from widesift.plans import modelling

MINIMAL_SETTINGS = Settings(
    n_folds=2, n_trees=2, forest_depth=2, n_rounds=1, max_iterations=1
)


@pytest.fixture
def overlaps(spark, monkeypatch):
    """Set a minimal memory budget and record whether each fit starts while another is running."""
    overlap_flags = []
    fit_lock = Lock()
    original_fit = classifiers.Estimator.fit

    def spy_fit(estimator, df):
        overlap_flags.append(fit_lock.locked())
        with fit_lock:
            time.sleep(0.3)
            return original_fit(estimator, df)

    monkeypatch.setattr(classifiers.Estimator, "fit", spy_fit)
    spark.conf.set(FIT_CELLS_SETTING, "1")
    yield overlap_flags
    spark.conf.unset(FIT_CELLS_SETTING)


@pytest.mark.parametrize(
    ("rows_per_core", "expected"), [(10, 5), (30_000_000, 2), (10**9, 1)]
)
def test_fit_concurrency_decreases_with_row_count(spark, rows_per_core, expected):
    n_rows = rows_per_core * spark.sparkContext.defaultParallelism
    assert (
        Examples(spark.range(0), Preprocessor({"f1": 0.0}), n_rows).fits_at_once
        == expected
    )


@pytest.mark.parametrize(
    "job",
    [
        modelling.cross_validate,
        modelling.median_leakage,
        modelling.best_model,
        modelling.importance_coverage,
        modelling.out_of_fold_scores,
    ],
)
def test_fits_run_sequentially_with_minimal_memory_budget(
    spark, odd_dir, overlaps, job
):
    job(spark, odd_dir, settings=MINIMAL_SETTINGS)
    assert len(overlaps) > 1 and not any(overlaps)
