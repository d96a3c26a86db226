"""Point-in-time running totals, computed without a range join against the history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from widesift.operators.ordering import running_totals


def sum_as_of(
    as_of_df: DataFrame, changes: DataFrame, by: Sequence[str], time_col: str
) -> DataFrame:
    """For each row of ``as_of_df``, sum the strictly earlier ``changes`` in the same group.

    Rows of ``as_of_df`` must be distinct. Every column of ``changes`` other than the keys ``by``
    and ``time_col`` is summed. Rows with a null key are dropped from both inputs. The inputs are
    unioned into one range-partitioned timeline, so a skewed group is spread across tasks.
    """
    key_cols = [*by, time_col]
    value_cols = [name for name in changes.columns if name not in key_cols]
    deltas = changes.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    timeline = (
        as_of_df.withColumn("_is_change", lit(False))
        .unionByName(
            deltas.withColumn("_is_change", lit(True)), allowMissingColumns=True
        )
        .dropna(subset=key_cols)
    )
    order_cols = [
        time_col,
        "_is_change",
        *(name for name in as_of_df.columns if name not in key_cols),
    ]
    cumulative = running_totals(
        timeline, by, order_cols, {name: col(name) for name in value_cols}
    )
    totals = (col(f"{name}_before").alias(name) for name in value_cols)
    return cumulative.filter(~col("_is_change")).select(*as_of_df.columns, *totals)
