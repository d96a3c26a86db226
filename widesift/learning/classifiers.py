"""Supported classifiers, with a common interface for fitting and scoring.

To add a classifier, register a builder for any probabilistic Spark ML estimator in ``CLASSIFIERS``
and list it in ``Settings.candidates``. Its input has ``features``, ``label`` and ``weight``.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from widesift.functions.columns import column
from widesift.learning.boosting import MAX_DEPTH, HistogramBoosting
from widesift.learning.forest import MAX_DEPTH as MAX_FOREST_DEPTH
from widesift.learning.forest import HistogramForest
from widesift.learning.logistic import RidgeLogistic
from widesift.learning.settings import (
    BOOSTING,
    DEFAULT_SETTINGS,
    FOREST,
    LBFGS,
    LOGISTIC,
    NEWTON,
    Settings,
)
from widesift.operators.cells import PACKED
from widesift.operators.labels import balanced_weight, class_sizes, require_both_classes
from widesift.session import run_concurrently

_PROBABILITY_COLUMN = "class_probabilities"
# Below this row count, the overhead of starting Python tasks on each pass outweighs the speedup.
_LARGE_TABLE_ROWS = 250_000


def fit_classifier(
    name: str,
    rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    sizes: Mapping[int, int] | None = None,
) -> Model:
    """Fit the classifier ``name`` on rows with a ``features`` vector and a ``label``.

    Logistic regression and random forest use balanced class weights; gradient boosting does not.
    ``sizes`` is the row count per class, computed from ``rows`` if omitted.
    """
    sizes = class_sizes(rows) if sizes is None else sizes
    require_both_classes(sizes)
    estimator = CLASSIFIERS[name](settings, sum(sizes.values()))
    estimator.set(estimator.probabilityCol, _PROBABILITY_COLUMN)
    return estimator.fit(rows.withColumn("weight", balanced_weight(sizes)))


def fit_classifiers(
    names: Sequence[str],
    rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    parallelism: int = 5,
) -> dict[str, Model]:
    """Fit several classifiers on the same rows, running up to ``parallelism`` fits concurrently."""
    fit_tasks = [partial(fit_classifier, name, rows, settings) for name in names]
    return dict(zip(names, run_concurrently(rows.sparkSession, fit_tasks, parallelism)))


def score(model: Model, rows: DataFrame) -> DataFrame:
    """Replace ``features`` with the ``probability`` of label 1. Supports streaming DataFrames."""
    passthrough_cols = [
        column(name) for name in rows.columns if name not in ("features", PACKED)
    ]
    probability = vector_to_array(col(_PROBABILITY_COLUMN))[1]
    return model.transform(rows).select(
        *passthrough_cols, probability.alias("probability")
    )


def _build_logistic_regression(settings: Settings, n_rows: int) -> Estimator:
    common_params = {"weightCol": "weight", "maxIter": settings.max_iterations}
    solvers = {
        NEWTON: RidgeLogistic,
        # MLlib averages the loss over rows, so this penalty gives the same optimum as RidgeLogistic.
        LBFGS: partial(LogisticRegression, regParam=1 / n_rows, standardization=False),
    }
    return solvers[settings.logistic_solver](**common_params)


def _build_random_forest(settings: Settings, n_rows: int) -> Estimator:
    common_params = {
        "weightCol": "weight",
        "numTrees": settings.n_trees,
        "maxDepth": settings.forest_depth,
        "seed": settings.seed,
    }
    if n_rows >= _LARGE_TABLE_ROWS and 1 <= settings.forest_depth <= MAX_FOREST_DEPTH:
        return HistogramForest(**common_params)
    return RandomForestClassifier(
        impurity="gini",
        featureSubsetStrategy="sqrt",
        # Cache node IDs to avoid traversing each tree from the root for every row on every pass.
        cacheNodeIds=True,
        **common_params,
    )


def _build_gradient_boosting(settings: Settings, n_rows: int) -> Estimator:
    use_histogram = (
        n_rows >= _LARGE_TABLE_ROWS and 1 <= settings.boosting_depth <= MAX_DEPTH
    )
    return (HistogramBoosting if use_histogram else GBTClassifier)(
        maxIter=settings.n_rounds,
        maxDepth=settings.boosting_depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    )


CLASSIFIERS = {
    LOGISTIC: _build_logistic_regression,
    FOREST: _build_random_forest,
    BOOSTING: _build_gradient_boosting,
}
