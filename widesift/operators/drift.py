"""Feature drift between new data and the data a preprocessor and model were fitted on."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from widesift.operators.cells import reindex_by_column, unpivot_numeric
from widesift.operators.describe import describe, describe_columns, tally
from widesift.session import run_concurrently
from widesift.sources.workspace import checkpoint


def compare_features(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare missing rates and medians, and measure each feature's drift from train to test.

    ``mean_shift`` is in training standard deviations, and ``n_outside`` counts the test values
    outside the training range. Each table is scanned once.
    """
    keys = ["column_name"]
    train_stats_df, test_counts_df = run_concurrently(
        train_df.sparkSession,
        [
            lambda: checkpoint(describe_columns(train_df, features)),
            partial(checkpoint, tally(unpivot_numeric(test_df, features), keys)),
        ],
    )
    in_range_sql = "coalesce(value BETWEEN min_value AND max_value, value IS NULL)"
    # The training statistics are safe to broadcast: one row per feature, regardless of input size.
    out_of_range_df = (
        test_counts_df.join(broadcast(train_stats_df), keys, "left")
        .groupBy(*keys)
        .agg(expr(f"sum(IF({in_range_sql}, 0, weight)) AS n_outside"))
    )
    return (
        reindex_by_column(out_of_range_df, features, zero=["n_outside"])
        .join(train_stats_df.alias("train"), keys, "left")
        .join(describe(test_counts_df, keys).alias("test"), keys, "left")
        .selectExpr(
            "column_name AS feature",
            "train.missing_pct AS train_missing_pct",
            "test.missing_pct AS test_missing_pct",
            "train.median AS train_median",
            "test.median AS test_median",
            "try_divide(test.mean - train.mean, train.std) AS mean_shift",
            "n_outside",
        )
    )
