"""Exact ROC curve and AUC, for any number of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr

from widesift.operators.ordering import (
    RANGE_ID,
    running_totals,
    with_range_id,
    sum_before,
)


def roc_auc(
    predictions: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``auc`` per group from the scores and ``label``.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting half. It is null unless both classes are present. Null scores are ignored. Pairs
    are never materialised: counts are aggregated per distinct score, then within score ranges, and
    finally across ranges, so no task holds an entire group.
    """
    score_counts = (
        predictions.groupBy(*by, score_col)
        .agg(expr("count_if(label = 1) AS ones"), expr("count_if(label = 0) AS zeros"))
        .selectExpr(
            *by,
            score_col,
            f"IF({score_col} IS NULL, 0, ones) AS n_positive",
            f"IF({score_col} IS NULL, 0, zeros) AS n_negative",
        )
        .withColumn("wins", expr("0.5D * n_positive * n_negative"))
    )
    ranges = _merge_score_ranges(
        with_range_id(score_counts, by, [score_col]), [*by, RANGE_ID], score_col
    )
    return _merge_score_ranges(ranges, by, RANGE_ID).selectExpr(
        *by,
        "n_positive",
        "n_negative",
        "try_divide(wins, 1D * n_positive * n_negative) AS auc",
    )


def _merge_score_ranges(
    ranges: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge disjoint score ranges; a range's positives outrank every negative in lower ranges."""
    lower_negatives = sum_before(
        "n_negative", Window.partitionBy(*by).orderBy(order_col)
    )
    return (
        ranges.withColumn("lower_negatives", lower_negatives)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(n_positive), 0) AS n_positive"),
            expr("coalesce(sum(n_negative), 0) AS n_negative"),
            expr("sum(wins + 1D * n_positive * lower_negatives) AS wins"),
        )
    )


def threshold_curve(predictions: DataFrame, score_col: str) -> DataFrame:
    """Compute classification counts and rates using each distinct score as the ``threshold``.

    Rows scoring at or above the threshold are predicted positive, and null scores are ignored.
    Cumulative counts are range-partitioned by score, so no task holds the entire curve.
    """
    score_counts = (
        predictions.dropna(subset=[score_col, "label"])
        .groupBy(col(score_col).alias("threshold"))
        .agg(expr("count_if(label = 1) AS ones"), expr("count_if(label = 0) AS zeros"))
    )
    count_cols = {name: col(name) for name in ("ones", "zeros")}
    cumulative = running_totals(
        score_counts, [], [desc("threshold")], count_cols
    ).selectExpr(
        "threshold",
        "ones_before + ones AS true_positives",
        "zeros_before + zeros AS false_positives",
        "ones_total AS n_positive",
        "zeros_total AS n_negative",
    )
    return cumulative.selectExpr(
        "*",
        "try_divide(true_positives, n_positive) AS recall",
        "try_divide(false_positives, n_negative) AS false_positive_rate",
        "true_positives / (true_positives + false_positives) AS precision",
    )


def summarise_aucs(aucs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count, mean and population standard deviation of non-null ``auc`` per group."""
    return aucs.groupBy(*by).agg(
        expr("CAST(count(auc) AS INT) AS n_scores"),
        expr("avg(auc) AS auc_mean"),
        expr("stddev_pop(auc) AS auc_std"),
    )
