"""Jobs that convert the raw wide table to imputed numeric features and report on the effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from widesift.functions.columns import (
    DEFAULT_ROLES,
    Roles,
    column,
    require_columns_absent,
)
from widesift.functions.numbers import parsed, parse_columns_to_array
from widesift.operators.cells import unpivot_numeric
from widesift.operators.components import Reduction
from widesift.operators.describe import describe_columns, quantile, tally
from widesift.operators.labels import (
    VALIDATION_COLUMNS,
    with_validation_errors,
    with_label,
)
from widesift.operators.missing import missing_by_stage
from widesift.operators.preprocessing import (
    Preprocessor,
    unpack_features,
    feature_status,
    compute_imputation_effect,
    compute_feature_stats,
    assemble_features,
    preparation_counts,
)
from widesift.operators.profile import value_distribution
from widesift.plans.impressions import (
    KEY,
    TARGET,
    select_feature_results,
    read_training,
)
from widesift.sources.tables import (
    TEST,
    TRAIN,
    read_table,
    create_local_df,
    spread,
    union_all,
    write_partitioned,
    write_tables,
)
from widesift.sources.workspace import resolve_output_folder


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the label and features as numbers; invalid values become null instead of raising."""
    df, features = read_training(spark, data_dir)
    return spread(df).select(
        KEY,
        parsed(df, TARGET).alias("y_value"),
        parse_columns_to_array(df, features).alias("features"),
    )


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing feature values at each preprocessing stage."""
    df, features = read_training(spark, data_dir)
    return missing_by_stage(spread(df), features)


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of every feature with at least one numeric value."""
    df, features = read_training(spark, data_dir)
    by = ["column_name"]
    medians = quantile(tally(unpivot_numeric(df, features), by), by, 0.5).filter(
        "n > 0"
    )
    return select_feature_results(
        medians.withColumnRenamed("quantile", "median"), "feature", "n", "median"
    )


def imputation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how median imputation changes each feature's mean and standard deviation."""
    df, features = read_training(spark, data_dir)
    return compute_imputation_effect(describe_columns(df, features))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the median, returning one named column per retained feature."""
    df, features = read_training(spark, data_dir)
    preprocessor = Preprocessor.fit(df, features)
    imputed_df = preprocessor.transform(spread(df), keep=[KEY, TARGET])
    return unpack_features(imputed_df.drop("n_filled"), preprocessor.features)


def drop_empty_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop features with no numeric values and report each feature's status or drop reason.

    Writes ``cleaned`` (ids, target and retained features, not imputed) and ``feature_status``.
    """
    df, features = read_training(spark, data_dir)
    status = {row.feature: row for row in feature_status(df, features).collect()}
    retained = [name for name in features if status[name].n_numbers]
    positions = {name: position for position, name in enumerate(retained, start=1)}
    numeric_df = spread(df).select(
        *map(column, DEFAULT_ROLES.ids(df)),
        TARGET,
        assemble_features(df, retained).alias("features"),
    )
    return write_tables(
        resolve_output_folder(spark, output, "cleaned"),
        cleaned=unpack_features(numeric_df, retained),
        feature_status=create_local_df(
            spark,
            [(*status[name], positions.get(name)) for name in features],
            "feature string, n_numbers bigint, status string, kept_position int",
        ),
    )["feature_status"]


def write_prepared(
    df: DataFrame, output: str, roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """Preprocess all rows in two scans: one to compute feature statistics, one to transform.

    Writes ``prepared``, ``data_preprocessor``, ``class_distribution`` and ``preparation_counts``,
    and returns the prepared rows: the key (if present), ``label`` and the ``features`` array.
    """
    spark = df.sparkSession
    roles.require_trainable(df)
    feature_stats = compute_feature_stats(df, roles.features(df))
    preprocessor = Preprocessor.from_facts(feature_stats)
    preprocessor.save(spark, output)
    labelled_df = with_label(spread(df), roles)
    prepared_df = preprocessor.transform(labelled_df, keep=[*roles.keys(df), "label"])
    return write_tables(
        output,
        prepared=prepared_df.drop("n_filled"),
        class_distribution=value_distribution(df, roles.target),
        preparation_counts=preparation_counts(spark, feature_stats),
    )["prepared"]


def prepare_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the training table to imputed numeric features and save the fitted preprocessor."""
    df = read_table(spark, data_dir, TRAIN)
    return write_prepared(df, resolve_output_folder(spark, output, "prepared"))


def save_preprocessor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the preprocessor, then read back and return its features and medians."""
    df, features = read_training(spark, data_dir)
    return Preprocessor.fit(df, features).save(
        spark, resolve_output_folder(spark, output, "medians")
    )


def apply_saved_preprocessor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the training preprocessor, then reload it and transform the test rows."""
    output = resolve_output_folder(spark, output, "medians")
    save_preprocessor(spark, data_dir, output)
    test_df = read_table(spark, data_dir, TEST)
    return Preprocessor.load(spark, output).transform(spread(test_df), keep=[KEY])


def reduce_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reduce the features to the principal components that explain 80% of the training variance.

    Saves the ``Reduction`` and applies the saved copy, writing ``train`` and ``test`` with their
    ids, the target (if present), ``scores`` and ``residual``.
    """
    output = resolve_output_folder(spark, output, "reduced")
    train_df, features = read_training(spark, data_dir)
    Reduction.fit(train_df, features).save(spark, output)
    pca = Reduction.load(spark, output)

    def apply_pca(df: DataFrame) -> DataFrame:
        target_columns = [TARGET] if TARGET in df.columns else []
        return pca.transform(spread(df), keep=[*DEFAULT_ROLES.ids(df), *target_columns])

    written = write_tables(
        output,
        train=apply_pca(train_df),
        test=apply_pca(read_table(spark, data_dir, TEST)),
    )
    n_components_expr = f"{pca.loadings.shape[1]} AS n_components"
    return union_all(
        df.selectExpr(
            f"'{source}' AS source", KEY, n_components_expr, "scores", "residual"
        )
        for source, df in written.items()
    )


def quarantine_faulty_rows(
    df: DataFrame, output: str, roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """Quarantine rows with a missing or invalid label or an infinite feature value.

    A single pass partitions the unmodified rows into ``rows/row_status=accepted`` and
    ``rows/row_status=faulty``. Faulty rows are then written with all their columns and validation
    errors to ``quarantine``, which is returned. ``verdict`` records whether both classes remain.
    """
    require_columns_absent(df, ["row_status"])
    row_status = expr(
        "IF(label_problem IS NULL AND n_infinite = 0, 'accepted', 'faulty')"
    )
    validated_df = with_validation_errors(spread(df), roles).withColumn(
        "row_status", row_status
    )
    partitioned_df = write_partitioned(
        validated_df.drop(*VALIDATION_COLUMNS), output, "rows", "row_status"
    )
    summary_df = (
        with_label(partitioned_df, roles)
        .selectExpr(
            "count_if(row_status = 'accepted') AS n_accepted",
            "count_if(row_status = 'faulty') AS n_quarantined",
            "count_if(row_status = 'accepted' AND label = 0) AS n_negative",
            "count_if(row_status = 'accepted' AND label = 1) AS n_positive",
        )
        .selectExpr("*", "n_negative > 0 AND n_positive > 0 AS both_classes_remain")
    )
    quarantine_df = with_validation_errors(
        partitioned_df.filter("row_status = 'faulty'").drop("row_status"), roles
    )
    return write_tables(output, quarantine=quarantine_df, verdict=summary_df)[
        "quarantine"
    ]


def validate_training_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows that are invalid for training and return them with validation errors."""
    df = read_table(spark, data_dir, TRAIN)
    quarantine_df = quarantine_faulty_rows(
        df, resolve_output_folder(spark, output, "validated")
    )
    return quarantine_df.select(KEY, TARGET, *VALIDATION_COLUMNS)
