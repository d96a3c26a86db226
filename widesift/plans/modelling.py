"""Jobs that fit classifiers on the training table, evaluate them and explain them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from widesift.functions.columns import DEFAULT_ROLES
from widesift.learning import evaluation, importance
from widesift.learning.artifacts import Scorer
from widesift.learning.classifiers import fit_classifier, fit_classifiers, score
from widesift.learning.examples import Examples, prepare_examples
from widesift.learning.settings import (
    BOOSTING,
    DEFAULT_SETTINGS,
    FOREST,
    LOGISTIC,
    Settings,
)
from widesift.operators.auc import summarise_aucs, threshold_curve
from widesift.operators.labels import class_sizes, require_both_classes
from widesift.operators.preprocessing import Preprocessor
from widesift.plans.impressions import KEY
from widesift.plans.splitting import SAMPLE_SIZES, write_split
from widesift.session import run_concurrently
from widesift.sources.storage import join
from widesift.sources.tables import TRAIN, read_table, create_local_df, write_table
from widesift.sources.workspace import resolve_output_folder

COVERAGE_SHARES = (0.5, 0.8, 0.9, 0.95, 0.99)


def training_examples(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    *,
    split: bool = False,
    folds: bool = False,
) -> Examples:
    """Prepare the labelled training rows for fitting, optionally assigning a split or folds."""
    df = read_table(spark, data_dir, TRAIN)
    return prepare_examples(df, settings=settings, split=split, folds=folds)


def logistic_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a class-weighted logistic model on the training split and score every labelled row."""
    return _score_split(spark, data_dir, LOGISTIC, settings)


def random_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a class-weighted random forest on the training split and score every labelled row."""
    return _score_split(spark, data_dir, FOREST, settings)


def gradient_boosting(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit boosted trees on the training split and score every labelled row."""
    return _score_split(spark, data_dir, BOOSTING, settings)


def logistic_coefficients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the logistic model on all labelled rows and return its unscaled log-odds coefficients."""
    examples = training_examples(spark, data_dir, settings)
    model = fit_classifier(LOGISTIC, examples.rows, settings)
    coefficients = zip(
        examples.preprocessor.features, model.coefficients.toArray(), strict=True
    )
    terms = [*coefficients, ("intercept", model.intercept)]
    return create_local_df(spark, terms, "term string, coefficient double")


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the candidate models on the same split and rank them by validation AUC.

    Writes ``<model>/scores`` for each model, and a ``leaderboard`` with run times in seconds.
    """
    output = resolve_output_folder(spark, output, "comparison")
    examples = training_examples(spark, data_dir, settings, split=True)
    trial_fns = [
        partial(
            evaluation.run_trial, name, *examples.split(), settings, join(output, name)
        )
        for name in settings.candidates
    ]
    trials = [
        trial for _, trial in run_concurrently(spark, trial_fns, examples.fits_at_once)
    ]
    leaderboard = evaluation.leaderboard(spark, trials, examples.n_rows)
    return write_table(leaderboard, output, "leaderboard").drop("seconds")


def best_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the candidate with the highest validation AUC and its margin over the runner-up."""
    return compare_models(spark, data_dir, output, settings).selectExpr(
        "max_by(model_name, is_best) AS model_name",
        "max(auc) AS auc",
        "max(auc) - max(auc) FILTER (WHERE NOT is_best) AS auc_lead",
    )


def cross_validate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the boosted model's AUC and its variability with stratified cross-validation."""
    examples = training_examples(spark, data_dir, settings, folds=True)
    return evaluation.fold_table(
        spark, evaluation.fold_trials(BOOSTING, examples, settings)
    )


def fold_score_summary(
    spark: SparkSession,
    data_dir: str,
    model_name: str = LOGISTIC,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate a classifier and return the mean and standard deviation of its fold AUCs."""
    examples = training_examples(spark, data_dir, settings, folds=True)
    trials = evaluation.fold_trials(model_name, examples, settings)
    return summarise_aucs(evaluation.fold_table(spark, trials))


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute out-of-fold logistic model scores for every labelled row, for error analysis."""
    examples = training_examples(spark, data_dir, settings, folds=True)
    return evaluation.score_out_of_fold(LOGISTIC, examples, settings)


def learning_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare validation AUC at each training sample size with the full-data baseline."""
    examples = training_examples(spark, data_dir, settings, split=True)
    return evaluation.auc_by_sample_size(BOOSTING, examples, SAMPLE_SIZES, settings)


def boosting_round_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute loss and AUC per boosting round to check for convergence or overfitting."""
    examples = training_examples(spark, data_dir, settings, split=True)
    train_df, _ = examples.split()
    return evaluation.boosting_curve(
        fit_classifier(BOOSTING, train_df, settings), examples.rows
    )


def decision_thresholds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the boosted model's ROC and precision-recall curve for choosing a click threshold.

    Writes ``validation_scores`` and the ``curve`` over all of those scores, and returns the curve.
    """
    output = resolve_output_folder(spark, output, "thresholds")
    train_df, validation_df = training_examples(
        spark, data_dir, settings, split=True
    ).split()
    require_both_classes(class_sizes(validation_df))
    scores = score(fit_classifier(BOOSTING, train_df, settings), validation_df)
    written = write_table(
        scores.select(KEY, "label", "probability"), output, "validation_scores"
    )
    return write_table(threshold_curve(written, "probability"), output, "curve")


def median_leakage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare validation AUC when imputing with full-table versus training-only medians.

    Writes the ``split``, both ``medians`` side by side, and ``<preparation>/<model>/scores``.
    """
    output, df = resolve_output_folder(spark, output, "leakage"), read_table(
        spark, data_dir, TRAIN
    )
    prepare = partial(prepare_examples, df, settings=settings, split=True)
    baseline = prepare()
    share = settings.validation_share
    seed = settings.seed
    split_df = write_split(df, join(output, "split"), validation_share=share, seed=seed)
    train_preprocessor = Preprocessor.fit(
        split_df.filter("subset = 'train'"), DEFAULT_ROLES.features(df)
    )
    medians = [
        (f, median, train_preprocessor.medians.get(f))
        for f, median in baseline.preprocessor.medians.items()
    ]
    schema = "feature string, median_whole double, median_training double"
    write_table(create_local_df(spark, medians, schema), output, "medians")
    n_dropped = len(medians) - len(train_preprocessor.features)
    n_changed = (
        sum(full_median != train_median for _, full_median, train_median in medians)
        - n_dropped
    )
    leak_free = (
        prepare(preprocessor=train_preprocessor) if n_dropped or n_changed else baseline
    )

    def compare_auc(name: str) -> tuple:
        folders = [
            join(output, preparation, name) for preparation in ("whole", "training")
        ]
        _, baseline_trial = evaluation.run_trial(
            name, *baseline.split(), settings, folders[0]
        )
        if leak_free is baseline:
            leak_free_trial = baseline_trial
            write_table(
                spark.read.parquet(join(folders[0], "scores")), folders[1], "scores"
            )
        else:
            _, leak_free_trial = evaluation.run_trial(
                name, *leak_free.split(), settings, folders[1]
            )
        row_counts = (
            baseline.n_rows - baseline_trial.n_held_out,
            baseline_trial.n_held_out,
        )
        return (
            name,
            *row_counts,
            len(medians),
            n_dropped,
            n_changed,
            baseline_trial.auc,
            leak_free_trial.auc,
        )

    comparisons = [partial(compare_auc, name) for name in settings.candidates]
    return create_local_df(
        spark,
        run_concurrently(spark, comparisons, baseline.fits_at_once),
        "model_name string, n_train bigint, n_validation bigint, n_features int, n_dropped int,"
        " n_changed int, auc_whole double, auc_training double",
    ).selectExpr("*", "auc_whole - auc_training AS auc_gap")


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all features by importance in the random forest and the boosted model."""
    examples = training_examples(spark, data_dir, settings, split=True)
    train_df, _ = examples.split()
    models = fit_classifiers(
        (FOREST, BOOSTING), train_df, settings, examples.fits_at_once
    )
    return importance.importances(spark, models, examples.preprocessor.features)


def importance_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the features each tree model needs to reach 50% to 99% cumulative importance."""
    return importance.coverage(
        feature_importance(spark, data_dir, settings), COVERAGE_SHARES
    )


def cumulative_importance(
    spark: SparkSession,
    data_dir: str,
    model_name: str = FOREST,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit one tree model on all labelled rows and compute cumulative feature importance."""
    examples = training_examples(spark, data_dir, settings)
    model = fit_classifier(model_name, examples.rows, settings)
    return importance.importances(
        spark, {model_name: model}, examples.preprocessor.features
    )


def top_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the boosted model's top 20 features and the number that cover 80% of importance."""
    ranked = cumulative_importance(spark, data_dir, BOOSTING, settings)
    return importance.leading_features(ranked).drop("model_name")


def retrain_top_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refit the boosted model on the features covering 80% of importance and compare AUCs.

    The reduced model is saved with a preprocessor that lists and reads only those features.
    """
    examples = training_examples(spark, data_dir, settings, split=True)
    full_model, full_trial = evaluation.run_trial(BOOSTING, *examples.split(), settings)
    ranked = importance.importances(
        spark, {BOOSTING: full_model}, examples.preprocessor.features
    )

    reduced = examples.restrict(importance.covering_features(ranked))
    reduced_model, reduced_trial = evaluation.run_trial(
        BOOSTING, *reduced.split(), settings
    )
    scorer = Scorer(BOOSTING, reduced_model, reduced.preprocessor)
    scorer.save(spark, resolve_output_folder(spark, output, "small-model"))

    variants = [
        ("all", examples.preprocessor.features, full_trial),
        ("top_80", reduced.preprocessor.features, reduced_trial),
    ]
    return create_local_df(
        spark,
        [
            (name, features, len(features), t.n_held_out, t.auc)
            for name, features, t in variants
        ],
        "variant string, feature_names array<string>, n_features int, n_validation bigint,"
        " auc double",
    )


def _score_split(
    spark: SparkSession, data_dir: str, name: str, settings: Settings
) -> DataFrame:
    examples = training_examples(spark, data_dir, settings, split=True)
    train_df, _ = examples.split()
    scores = score(fit_classifier(name, train_df, settings), examples.rows)
    return scores.select(KEY, "label", "subset", "probability")
