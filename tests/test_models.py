"""Tests that evaluate classifiers on held-out rows and recompute their reports from the scores."""

import math
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import lit, udf

from tests.helpers import assert_rows_equal, pairwise_auc, sorted_rows, run_sql, stored
from widesift.errors import DataError
from widesift.learning import classifiers
from widesift.learning.examples import prepare_examples
from widesift.learning.logistic import RidgeLogistic
from widesift.learning.settings import BOOSTING, FOREST, LOGISTIC, Settings
from widesift.plans import modelling, preparation_sql
from widesift.session import run_concurrently
from widesift.sources.tables import TRAIN, read_table, create_local_df

# Small ensembles are enough for tests that do not check accuracy.
FAST_SETTINGS = Settings(n_trees=8, n_rounds=6)
CLASSIFIERS = [
    modelling.gradient_boosting,
    modelling.random_forest,
    modelling.logistic_regression,
]


def validation_auc(scores) -> float:
    held_out = scores.filter("subset = 'validation'").toPandas()
    return pairwise_auc(held_out.label, held_out.probability)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    """Return a temporary directory for each job that writes output."""
    jobs = [
        modelling.compare_models,
        modelling.best_model,
        modelling.retrain_top_features,
        modelling.decision_thresholds,
        modelling.median_leakage,
    ]
    return {job: str(tmp_path_factory.mktemp(job.__name__)) for job in jobs}


@pytest.fixture(scope="module")
def results(spark, odd_dir, outputs):
    """Return each job's result on the edge-case tables. Jobs run concurrently to save time."""
    fast_jobs = [
        modelling.cross_validate,
        modelling.learning_curve,
        modelling.feature_importance,
        modelling.importance_coverage,
        modelling.top_features,
    ]
    job_kwargs = {
        **{job: {} for job in CLASSIFIERS},
        **{job: {"settings": FAST_SETTINGS} for job in fast_jobs},
        **{
            job: {"settings": FAST_SETTINGS, "output": output}
            for job, output in outputs.items()
        },
        modelling.fold_score_summary: {
            "settings": FAST_SETTINGS,
            "model_name": BOOSTING,
        },
        modelling.boosting_round_curve: {"settings": Settings(n_rounds=9)},
    }
    tasks = [
        partial(job, spark, odd_dir, **kwargs) for job, kwargs in job_kwargs.items()
    ]
    return dict(zip(job_kwargs, run_concurrently(spark, tasks)))


@pytest.fixture(scope="module")
def boosted_scores(spark, odd_dir):
    return modelling.gradient_boosting(spark, odd_dir, FAST_SETTINGS)


@pytest.mark.parametrize("job", CLASSIFIERS)
def test_classifier_learns_synthetic_signal(results, job):
    scores = results[job]
    assert scores.filter("probability BETWEEN 0 AND 1").count() == scores.count()
    assert validation_auc(scores) > 0.8


def test_threshold_curve_matches_saved_scores(results, outputs):
    saved_scores = stored(outputs[modelling.decision_thresholds], "validation_scores")
    _, labels, scores = map(np.array, zip(*sorted_rows(saved_scores)))
    positives = labels.sum()
    negatives = (1 - labels).sum()
    expected = []
    for threshold in np.unique(scores):
        tp, fp = (
            int(((scores >= threshold) & (labels == label)).sum()) for label in (1, 0)
        )
        rates = (tp / positives, fp / negatives, tp / (tp + fp))
        expected.append((threshold, tp, fp, int(positives), int(negatives), *rates))
    assert_rows_equal(results[modelling.decision_thresholds], expected)
    tpr, fpr = np.array([(0, 0), *(row[5:7] for row in reversed(expected))]).T
    auc = np.diff(fpr) @ (tpr[1:] + tpr[:-1]) / 2
    assert auc == pytest.approx(pairwise_auc(labels, scores))


def test_leakage_is_measured_against_training_split_medians(results, outputs):
    output = outputs[modelling.median_leakage]
    medians = {
        feature: pair for feature, *pair in sorted_rows(stored(output, "medians"))
    }
    f1 = [row["f1"] for row in stored(output, "split", "rows", "subset=train")]
    assert medians["f1"][1] == np.nanmedian(np.array(f1, float))
    n_dropped = sum(train is None for _, train in medians.values())
    n_changed = sum(train not in (None, overall) for overall, train in medians.values())
    leaderboard = {
        row.model_name: row for row in results[modelling.compare_models].collect()
    }
    for row in results[modelling.median_leakage].collect():
        _, labels, scores = zip(
            *sorted_rows(stored(output, "training", row.model_name, "scores"))
        )
        aucs = leaderboard[row.model_name].auc, pairwise_auc(labels, scores)
        counts = len(f1), len(labels), 13, n_dropped, n_changed
        assert row[1:] == pytest.approx((*counts, *aucs, aucs[0] - aucs[1]))


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_logistic_coefficients_minimise_regularised_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    prepared = (
        run_sql(preparation_sql.PREPARED_TRAINING_ROWS, data_dir).to_pandas().dropna()
    )
    features = np.stack(prepared.features)
    labels = prepared.label.to_numpy()
    terms = modelling.logistic_coefficients(spark, data_dir).collect()
    *coefficients, intercept = (term.coefficient for term in terms)

    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    errors = weights * (
        np.exp(-np.logaddexp(0, -features @ coefficients - intercept)) - labels
    )
    gradient = errors @ (features - features.mean(axis=0)) + coefficients
    assert abs(errors.mean()) < 1e-7
    assert np.abs(gradient / (1 + features.std(axis=0)) / len(labels)).max() < 1e-7


def test_lbfgs_and_newton_converge_to_same_solution(spark, odd_dir):
    df = prepare_examples(read_table(spark, odd_dir, TRAIN)).rows

    def fit_and_predict(solver):
        model = classifiers.fit_classifier(
            LOGISTIC, df, Settings(logistic_solver=solver)
        )
        return classifiers.score(model, df).toPandas().probability

    assert (
        0 < (fit_and_predict("lbfgs") - fit_and_predict("newton")).abs().mean() < 0.001
    )


def test_compare_models_accepts_custom_spark_classifier(spark, odd_dir, monkeypatch):
    stump = DecisionTreeClassifier(maxDepth=1)
    monkeypatch.setitem(classifiers.CLASSIFIERS, "stump", lambda *_: stump)
    row = modelling.compare_models(
        spark, odd_dir, settings=Settings(candidates=("stump",))
    ).first()
    assert row.is_best and row.auc > 0.6


def test_forest_caches_node_ids_without_changing_trees(spark, odd_dir):
    examples = prepare_examples(read_table(spark, odd_dir, TRAIN))
    df = examples.rows.withColumn("weight", lit(1.0))
    forest = classifiers.CLASSIFIERS[FOREST](FAST_SETTINGS, examples.n_rows)
    assert forest.getCacheNodeIds()
    uncached_model = forest.fit(df, {forest.cacheNodeIds: False})
    assert forest.fit(df).toDebugString == uncached_model.toDebugString


def test_forest_is_independent_of_row_order_and_partitioning(spark, odd_dir):
    def fit_and_score(input_df):
        df = prepare_examples(input_df).rows
        return classifiers.score(
            classifiers.fit_classifier(FOREST, df, FAST_SETTINGS), df
        )

    train = read_table(spark, odd_dir, TRAIN)
    assert_rows_equal(
        fit_and_score(train), fit_and_score(train.orderBy("f85").repartition(7))
    )


@pytest.mark.parametrize(
    ("labels", "feature", "complaint"),
    [
        ("0000000000", "1", "Both classes must be present"),
        ("0000001111", "1", "at least 5 row"),
        ("0000011111", "junk", "No feature holds a number"),
    ],
)
def test_invalid_input_raises_descriptive_error(spark, labels, feature, complaint):
    rows = [(key, label, feature) for key, label in enumerate(labels)]
    with pytest.raises(DataError, match=complaint):
        prepare_examples(
            create_local_df(spark, rows, "id1 int, y string, f1 string"), folds=True
        )


def test_logistic_fit_rejects_values_whose_squares_overflow(spark):
    rows = [(1, "0", 1.7e308), (2, "1", -1.7e308), (3, "1", 1.0)]
    examples = prepare_examples(
        create_local_df(spark, rows, "id1 int, y string, f1 double")
    )
    with pytest.raises(DataError, match="overflows"):
        classifiers.fit_classifier(LOGISTIC, examples.rows)


def test_leaderboard_matches_saved_scores(results, outputs):
    output = outputs[modelling.compare_models]
    leaderboard = results[modelling.compare_models].orderBy("model_order").collect()
    assert [row.model_name for row in leaderboard] == [LOGISTIC, FOREST, BOOSTING]
    assert [row for row in leaderboard if row.is_best] == [
        max(leaderboard, key=lambda row: row.auc)
    ]
    for row in leaderboard:
        _, labels, scores = zip(*sorted_rows(stored(output, row.model_name, "scores")))
        assert (
            len(labels)
            == row.n_validation
            == math.ceil((row.n_train + row.n_validation) / 5)
        )
        assert row.auc == pytest.approx(pairwise_auc(labels, scores))
    assert all(row["seconds"] > 0 for row in stored(output, "leaderboard"))


def test_best_model_has_highest_auc_in_saved_leaderboard(results, outputs):
    best = results[modelling.best_model].first()
    output = outputs[modelling.best_model]
    first, second, _ = sorted(
        stored(output, "leaderboard"), key=lambda row: -row["auc"]
    )
    assert best == (first["model_name"], first["auc"], first["auc"] - second["auc"])


def test_learning_curve_is_constant_beyond_training_set_size(results):
    curve = results[modelling.learning_curve].collect()
    assert [row.sample_name for row in curve] == ["1000", "5000", "20000", "all"]
    assert len({row[1:] for row in curve}) == 1


def test_boosting_curve_matches_model_trained_for_fewer_rounds(results, boosted_scores):
    curve = sorted(results[modelling.boosting_round_curve].collect())
    assert [row.n_rounds for row in curve] == list(range(1, 10))
    assert curve[-1].train_loss < curve[0].train_loss

    scores = boosted_scores.toPandas()
    losses = -np.log(
        scores.probability.where(scores.label == 1, 1 - scores.probability)
    )
    expected = (*losses.groupby(scores.subset).mean(), validation_auc(boosted_scores))
    assert curve[FAST_SETTINGS.n_rounds - 1][2:] == pytest.approx(expected)


def test_importances_sum_to_one_and_rank_signal_feature_first(results):
    ranked = results[modelling.feature_importance].toPandas()
    coverage = results[modelling.importance_coverage].toPandas()
    for name in (FOREST, BOOSTING):
        features = (
            ranked[ranked.model_name == name]
            .sort_values("importance_rank")
            .set_index("feature")
        )
        assert (len(features), features.index[0], features.importance["f318"]) == (
            13,
            "f1",
            0,
        )
        assert features.cumulative_importance.iloc[-1] == pytest.approx(1)
        for _, threshold, n_features in coverage[
            coverage.model_name == name
        ].itertuples(index=False):
            assert n_features == (features.importance.cumsum() < threshold).sum() + 1


def test_top_features_ranks_signal_feature_first(results):
    top_features = sorted(results[modelling.top_features].collect())
    assert (len(top_features), top_features[0].feature) == (13, "f1")


def test_newton_solver_reads_input_only_once(spark, odd_dir):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads = udf(lambda label: rows_read.add(1) or label, "int")
    examples = prepare_examples(read_table(spark, odd_dir, TRAIN))
    df = examples.rows.withColumn("label", count_reads("label")).withColumn(
        "weight", lit(1.0)
    )
    RidgeLogistic().fit(df)
    assert rows_read.value == examples.n_rows
