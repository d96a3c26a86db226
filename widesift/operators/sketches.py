"""Single-pass estimates with error bounds, for tables where exact results are too expensive.

Each task emits a small sketch per column, so shuffle size does not grow with cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
)

from widesift.functions.numbers import double_array
from widesift.operators.auc import roc_auc
from widesift.operators.cells import reindex_by_column, unpivot_numeric, unpivot_raw
from widesift.operators.describe import QUARTILES
from widesift.sources.tables import coalesce_scan
from widesift.sources.workspace import checkpoint

# The rank error of ``percentile_approx`` is at most n / RANK_ACCURACY.
RANK_ACCURACY = 5_000
# 2**14 HyperLogLog registers have a standard error of 0.8%.
REGISTER_BITS = 14


def approx_distinct(table: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count each column's non-null values, and estimate its distinct count to within 5%."""
    # Hashing gives the sketch one input type, and keeps it from skipping empty strings.
    hashed_df = coalesce_scan(unpivot_raw(table, column_names)).selectExpr(
        "column_name",
        "IF(text IS NULL AND stored IS NULL, NULL, xxhash64(text, stored)) AS hash",
    )
    sketch_df = hashed_df.groupBy("column_name").agg(
        count("hash").alias("non_null"),
        hll_sketch_estimate(hll_sketch_agg("hash", REGISTER_BITS)).alias("estimate"),
    )
    capped_df = sketch_df.selectExpr(
        "column_name", "non_null", "least(estimate, non_null) AS approx_distinct"
    )
    return reindex_by_column(
        capped_df, column_names, zero=["non_null", "approx_distinct"]
    )


def approx_quartiles(
    table: DataFrame, column_names: Sequence[str], n_quantiles: int = 2_000
) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles, of columns with numeric data.

    The relative rank error is at most ``0.5 / n_quantiles + 1 / RANK_ACCURACY``. Zeros, which make
    up most of a wide table, are excluded from the sketch: their count is derived from the table's
    row count, and the target rank is offset accordingly.
    """
    sketch_df = (
        coalesce_scan(unpivot_numeric(table, column_names).filter("NOT value <=> 0D"))
        .groupBy("column_name")
        .agg(
            expr("count(*) AS n_seen"),
            expr("count(value) AS n_sketched"),
            expr("count_if(value < 0) AS n_negative"),
            expr("min(value) AS lowest"),
            expr("max(value) AS highest"),
            _even_quantiles(n_quantiles).alias("cuts"),
        )
    )
    stats = (
        reindex_by_column(
            sketch_df, column_names, zero=["n_seen", "n_sketched", "n_negative"]
        )
        .selectExpr("*", f"{table.count()}L - n_seen AS n_zero")
        .selectExpr("*", "n_sketched + n_zero AS n", "IF(n_zero > 0, 0D, NULL) AS zero")
    )

    def value_at_rank_sql(rank: str) -> str:
        return f"cuts[CAST(({rank} - 0.5D) / n_sketched * {n_quantiles} AS INT)]"

    def quantile_sql(probability: float) -> str:
        rank = f"ceil(n * {probability}D)"
        return (
            f"CASE WHEN {rank} <= n_negative THEN {value_at_rank_sql(rank)}"
            f" WHEN {rank} <= n_negative + n_zero THEN 0 ELSE {value_at_rank_sql(f'{rank} - n_zero')} END"
        )

    return stats.filter("n > 0").selectExpr(
        "column_name",
        "n",
        "least(lowest, zero) AS min_value",
        *(
            f"{quantile_sql(probability)} AS {name}"
            for name, probability in QUARTILES.items()
        ),
        "greatest(highest, zero) AS max_value",
    )


def heavy_hitters(unpivoted_ids: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each table's most frequent IDs in the output of ``identifiers.unpivot_integer_ids``.

    Every ID with at least ``min_share`` of the rows is reported, and none with under half of that.
    A frequent-items sketch with m counters has a count error below 4/m of the rows, which here is
    ``min_share / 20``.
    """
    top_k = round(2 / min_share)
    sketch_df = (
        coalesce_scan(unpivoted_ids)
        .groupBy("table_name", "column_name")
        .agg(
            expr(f"approx_top_k(id_value, {top_k}, {40 * top_k}) AS top"),
            count("*").alias("n_table_rows"),
        )
    )
    return (
        sketch_df.selectExpr(
            "table_name",
            "column_name",
            "inline(top) AS (id_value, approx_rows)",
            "n_table_rows",
        )
        .filter("id_value IS NOT NULL")
        .filter(col("approx_rows") >= 0.75 * min_share * col("n_table_rows"))
    )


def approx_auc(
    labelled_df: DataFrame, column_names: Sequence[str], n_quantiles: int = 1_000
) -> DataFrame:
    """Estimate each column's AUC from ``n_quantiles`` evenly spaced quantiles per class.

    The AUC error is bounded by the rank error of each class, so the estimate is within
    ``1 / n_quantiles + 2 / RANK_ACCURACY`` regardless of the score range. Ties are preserved.
    """
    sketch_df = checkpoint(
        coalesce_scan(unpivot_numeric(labelled_df, column_names, keep=["label"]))
        .groupBy("column_name", "label")
        .agg(
            count("value").alias("n"),
            _even_quantiles(n_quantiles).alias("scores"),
        )
    )
    counts = sketch_df.groupBy("column_name").agg(
        expr("sum(n * label) AS n_positive"), expr("sum(n * (1 - label)) AS n_negative")
    )
    quantile_scores = sketch_df.selectExpr(
        "column_name", "label", "explode(scores) AS score"
    )
    estimates = roc_auc(quantile_scores, "score", ["column_name"]).selectExpr(
        "column_name", "auc AS approx_auc"
    )
    joined_df = counts.join(estimates, "column_name", "left")
    return reindex_by_column(joined_df, column_names, zero=["n_positive", "n_negative"])


def _even_quantiles(n_quantiles: int) -> Column:
    """Estimate quantiles of ``value`` at the midpoints of ``n_quantiles`` equal-frequency bins."""
    probabilities = double_array((i + 0.5) / n_quantiles for i in range(n_quantiles))
    return percentile_approx("value", probabilities, RANK_ACCURACY)
