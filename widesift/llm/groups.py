"""Skew-tolerant grouping operations that stay parallel when one group dominates the data."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from widesift.operators.key_filter import bit_mask
from widesift.sources.tables import write_table
from widesift.sources.workspace import resolve_output_folder

_SALT_COLUMN = "_salt"
_N_SALT_BUCKETS = 64


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_source_col: str,
    **aggregations: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window but without sending a group to one task.

    Groups are partially aggregated before the shuffle. The aggregates are joined back with a salt
    derived from ``salt_source_col``, a column that varies within a group, and are replicated only
    for the salts in use. Adaptive query execution splits any remaining skewed partitions.
    ``group_cols`` must not contain nulls. ``df`` is read twice, so checkpoint it if it is expensive
    to compute.
    """
    salted_df = df.withColumn(
        _SALT_COLUMN, pmod(F.hash(salt_source_col), lit(_N_SALT_BUCKETS))
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    used_salts = F.filter(
        sequence(lit(0), lit(_N_SALT_BUCKETS - 1)),
        lambda salt: bit_get(_SALT_COLUMN, salt) == 1,
    )
    aggregated_df = (
        salted_df.groupBy(*group_cols)
        .agg(*agg_exprs, bit_or(bit_mask(col(_SALT_COLUMN))).alias(_SALT_COLUMN))
        .select(*group_cols, *aggregations, explode(used_salts).alias(_SALT_COLUMN))
    )
    return salted_df.join(
        aggregated_df.hint("merge"), [*group_cols, _SALT_COLUMN]
    ).drop(_SALT_COLUMN)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, return an edge from each node to its component's minimum node.

    The minimum node itself has no row. Large-star and small-star steps alternate (Kiveris et al.,
    2014), so the edge count never grows and long chains converge in a few iterations.
    """
    node = col("node")
    neighbor = col("other")
    min_neighbor = col("least")
    canonical_edge = [
        greatest(node, neighbor).alias("node"),
        least(node, neighbor).alias("other"),
    ]
    # A checkpoint would keep Spark's size estimate, which every join squares: after a dozen
    # iterations, computing it takes longer than the job. A written table reports its actual size.
    output_dir = resolve_output_folder(edges_df.sparkSession, None, "components")
    for table_name in cycle(["even", "odd"]):
        edges_df = write_table(
            edges_df.filter(node != neighbor).select(*canonical_edge).distinct(),
            output_dir,
            table_name,
        )
        bidirectional_df = edges_df.union(edges_df.select(neighbor, node))
        # At convergence, a node with a smaller neighbor has no other neighbors.
        is_unfinished = ((F.min(neighbor) < node) & (count("*") > 1)).alias(
            "is_unfinished"
        )
        if (
            not bidirectional_df.groupBy(node)
            .agg(is_unfinished)
            .filter("is_unfinished")
            .count()
        ):
            return edges_df
        large_star_df = (
            with_group_totals(
                bidirectional_df, ["node"], "other", least=F.min(neighbor)
            )
            .filter(neighbor > node)
            .select(neighbor.alias("node"), least(node, min_neighbor).alias("other"))
        )
        edges_df = with_group_totals(
            large_star_df, ["node"], "other", least=F.min(neighbor)
        ).select(
            when(neighbor == min_neighbor, node).otherwise(neighbor).alias("node"),
            min_neighbor.alias("other"),
        )
