"""Descriptive statistics: exact quartiles, mergeable moments and histograms.

Inputs have a ``value`` column of finite doubles or nulls, as returned by ``cells.unpivot_numeric``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    try_divide,
    var_pop,
    when,
)

from widesift.operators.cells import unpivot_numeric
from widesift.operators.ordering import running_totals, running_totals_around
from widesift.sources.workspace import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("n", "mean", "std", "min_value", *QUARTILES, "max_value")


def tally(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the occurrences of each distinct value per group as ``weight``."""
    return values_df.groupBy(*by, "value").agg(count("*").alias("weight"))


def describe_columns(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run ``describe`` on the numeric values of each column in ``names``, optionally grouped."""
    keys = ["column_name", *by]
    return describe(tally(unpivot_numeric(df, names, keep=by), keys), keys)


def describe(value_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``missing_pct`` and ``STATISTICS`` per group from ``tally`` output.

    Quartiles are exact and linearly interpolated. They are derived from cumulative counts, because
    ``percentile`` would hold all of a group's distinct values in one task's memory. Only ranges
    containing a quartile are sorted; the others contribute to the moments without sorting.
    """
    counts_df = value_counts_df.withColumn(
        "count", expr("IF(value IS NULL, 0, weight)")
    )
    sum_exprs = {"count": expr("count"), "sum": expr("count * value")}
    positions = [expr(_position_sql(probability)) for probability in QUARTILES.values()]
    cumulative_df = (
        running_totals_around(
            counts_df, by, ["value"], sum_exprs, *positions, keep_others=True
        )
        .selectExpr("*", "try_divide(sum_total, count_total) AS centre")
        .selectExpr("*", "value - centre AS gap")
    )
    stats_df = cumulative_df.groupBy(*by).agg(
        expr("sum(weight) AS n_rows"),
        expr("sum(count) AS n"),
        expr("max(centre) AS centre"),
        expr("try_divide(sum(count * gap), sum(count)) AS error"),
        expr("sum(count * gap * gap) AS squares"),
        expr("min(value) AS min_value"),
        *(
            expr(f"{_quantile_sql(probability)} AS {name}")
            for name, probability in QUARTILES.items()
        ),
        expr("max(value) AS max_value"),
    )
    # The mean residual is the rounding error of the first-pass mean. Correcting for it preserves
    # precision for large values with low variance, such as epoch times.
    corrected_df = stats_df.selectExpr(
        "*",
        "100D * (n_rows - n) / n_rows AS missing_pct",
        "centre + error AS mean",
        "squares - n * error * error AS scatter",
    )
    return with_std(corrected_df).select(*by, "n_rows", "missing_pct", *STATISTICS)


def quantile(
    value_counts_df: DataFrame, by: Sequence[str], probability: float
) -> DataFrame:
    """Compute ``n_rows``, ``n`` and the exact ``quantile`` per group from ``tally`` output.

    This is cheaper than ``describe``, because only the ranges containing the quantile are used.
    """
    counts_df = value_counts_df.withColumn(
        "count", expr("IF(value IS NULL, 0, weight)")
    )
    sum_exprs = {"count": expr("count"), "rows": expr("weight")}
    cumulative_df = running_totals_around(
        counts_df, by, ["value"], sum_exprs, expr(_position_sql(probability))
    )
    return cumulative_df.groupBy(*by).agg(
        expr("max(rows_total) AS n_rows"),
        expr("max(count_total) AS n"),
        expr(f"{_quantile_sql(probability)} AS quantile"),
    )


def _position_sql(probability: float) -> str:
    return f"greatest(count_total - 1, 0) * {probability}D"


def _quantile_sql(probability: float) -> str:
    position = _position_sql(probability)
    lower = f"min(IF(count_before + count > floor({position}), value, NULL))"
    upper = f"min(IF(count_before + count > ceil({position}), value, NULL))"
    fraction = f"max({position} % 1)"
    return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def compute_moments(cells_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate numeric cells into a fixed-size summary per group; supports streaming input.

    ``scatter`` is the sum of squared deviations from the mean.
    """
    return cells_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_if("is_present").alias("non_null"),
        count("value").alias("n"),
        avg("value").alias("mean"),
        (var_pop("value") * count("value")).alias("scatter"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def merge_moments(partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial ``compute_moments`` results, of which each group should have only a few."""
    window = Window.partitionBy(*by)
    n, mean = col("n"), col("mean")
    pooled_mean = try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
    return (
        partials_df.withColumn("pooled", pooled_mean)
        .groupBy(*by)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("non_null").alias("non_null"),
            F.sum(n).alias("n"),
            F.max("pooled").alias("mean"),
            F.sum(col("scatter") + n * (mean - col("pooled")) ** 2).alias("scatter"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def with_std(summary_df: DataFrame) -> DataFrame:
    """Replace ``scatter`` with the sample standard deviation. Constant groups get exact results."""
    std_sql = "sqrt(greatest(scatter, 0) / (n - 1))"
    return summary_df.selectExpr(
        "* EXCEPT (mean, scatter)",
        "IF(min_value = max_value, min_value, mean) AS mean",
        f"CASE WHEN n < 2 THEN NULL WHEN min_value = max_value THEN 0 ELSE {std_sql} END AS std",
    )


def histogram(cells_df: DataFrame, bins: int = 30) -> DataFrame:
    """Count each column's values in equal-width bins from min to max, including empty bins.

    The last bin includes the maximum, and a constant column spans its value plus and minus 0.5.
    """
    return histogram_from_counts(checkpoint(tally(cells_df, ["column_name"])), bins)


def histogram_from_counts(value_counts_df: DataFrame, bins: int = 30) -> DataFrame:
    """Build the ``histogram`` from per-column ``tally`` output, which is read more than once."""
    non_null_df = value_counts_df.filter(col("value").isNotNull())
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds_df = non_null_df.groupBy("column_name").agg(
        (F.min("value") - margin).alias("low"), (F.max("value") + margin).alias("high")
    )
    low = col("low")
    width = col("high") - col("low")
    bin_number = col("bin_number")
    bin_position = try_divide(bins * (col("value") - low), width)
    # The bounds are safe to broadcast: one row per column, regardless of the input row count.
    binned_df = non_null_df.join(broadcast(bounds_df), "column_name").select(
        *bounds_df.columns,
        (least(bin_position, lit(bins - 1)).cast("int") + 1).alias("bin_number"),
        "weight",
    )
    empty_bins_df = bounds_df.select(
        "*",
        explode(sequence(lit(1), lit(bins))).alias("bin_number"),
        lit(0).alias("weight"),
    )
    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy(*bounds_df.columns, "bin_number")
        .agg(F.sum("weight").alias("n_rows"))
        .select(
            "column_name",
            bin_number,
            (low + (bin_number - 1) * width / bins).alias("bin_low"),
            (low + bin_number * width / bins).alias("bin_high"),
            "n_rows",
        )
    )
