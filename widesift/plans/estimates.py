"""Cheaper approximations of the exact reports, based on sketches or a single sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from widesift.functions.columns import (
    NATIVE_NUMERIC_TYPES,
    NESTED_TYPES,
    columns_of_type,
    quote,
)
from widesift.operators import correlation, sketches
from widesift.operators.cells import reindex_by_column
from widesift.operators.describe import describe_columns
from widesift.operators.identifiers import unpivot_integer_ids
from widesift.operators.labels import filter_labelled_rows
from widesift.operators.sampling import (
    exact_sample,
    hash_columns,
    sample_by_lowest_hash,
)
from widesift.plans.impressions import (
    CUSTOMER,
    KEY,
    OFFER,
    select_feature_results,
    interest_scores,
    read_training,
)
from widesift.sources.tables import (
    EVENTS,
    LONG_TABLES,
    TRAIN,
    TRANSACTIONS,
    for_each_table,
    read_table,
    read_tables,
)

SKEWED_IDS = {
    TRAIN: (CUSTOMER, OFFER),
    EVENTS: (CUSTOMER, OFFER),
    TRANSACTIONS: (CUSTOMER, "id_merchant"),
}


def sampled_profile(spark: SparkSession, data_dir: str, size: int = 5_000) -> DataFrame:
    """Estimate every feature's missing percentage and median from one uniform sample."""
    table, features = read_training(spark, data_dir)
    stats = describe_columns(exact_sample(table, [KEY], size), features)
    reindexed_stats = reindex_by_column(stats, features, zero=["n_rows", "n"])
    return select_feature_results(
        reindexed_stats, "feature", "n_rows AS n_sampled", "n", "missing_pct", "median"
    )


def sampled_correlation_screen(
    spark: SparkSession, data_dir: str, size: int = 1_000
) -> DataFrame:
    """List the pairs of natively numeric columns that correlate strongly in one uniform sample.

    The sample takes the rows with the lowest hashes, so no others are shuffled. Exact duplicates
    are sampled together, which can reduce the sample size. ``corr_low`` and ``corr_high`` are the
    Fisher 95% confidence interval, which shows the uncertainty for sparse column pairs. It assumes
    roughly normal data and requires at least four pairwise-complete rows.
    """
    table = read_table(spark, data_dir, TRAIN)
    numeric_cols = columns_of_type(table, NATIVE_NUMERIC_TYPES)
    projected_df = table.selectExpr(*map(quote, dict.fromkeys([KEY, *numeric_cols])))
    hashed_df = projected_df.withColumn(
        "_draw", hash_columns(projected_df, projected_df.columns)
    )
    sample = sample_by_lowest_hash(hashed_df, col("_draw"), size, table.count())
    pairs = correlation.pairwise_correlation(sample, numeric_cols)
    margin = "IF(n_pairs > 3, 1.96 / sqrt(n_pairs - 3), NULL)"
    return correlation.filter_strong_pairs(pairs).selectExpr(
        "col_a",
        "col_b",
        "n_pairs",
        "corr",
        f"tanh(atanh(corr) - {margin}) AS corr_low",
        f"tanh(atanh(corr) + {margin}) AS corr_high",
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every non-nested column of the long tables to within 5%."""

    def estimate_cardinality(table: DataFrame) -> DataFrame:
        nested_cols = columns_of_type(table, NESTED_TYPES)
        return sketches.approx_distinct(
            table, [c for c in table.columns if c not in nested_cols]
        )

    return for_each_table(spark, data_dir, LONG_TABLES, estimate_cardinality)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quartiles with a relative rank error of at most 0.1%."""
    table, features = read_training(spark, data_dir)
    return select_feature_results(sketches.approx_quartiles(table, features))


def approx_top_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, offers and merchants with at least 1% of a table, using one sketch each."""
    tables = read_tables(spark, data_dir, list(SKEWED_IDS))
    return sketches.heavy_hitters(unpivot_integer_ids(tables, SKEWED_IDS))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each interest score's AUC to within 0.002, without ranking the rows."""
    table = read_table(spark, data_dir, TRAIN)
    return select_feature_results(
        sketches.approx_auc(filter_labelled_rows(table), interest_scores(table))
    )
