"""Test that operators with multiple shuffles return the same rows after executor loss."""

import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_documents_df, random_text
from widesift.llm import exact_dedup, near_dedup, packing

ROWS = [(n, random_text(n % 8, 200) + " more" * (n % 3)) for n in range(48)]


def simulate_executor_loss(spark):
    """Discard the shuffle outputs and cached blocks of a local session's only executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "operator",
    [exact_dedup.exact_duplicates, near_dedup.near_duplicates, packing.pack_examples],
)
def test_result_is_unchanged_after_executor_loss(spark, operator):
    result_df = operator(make_documents_df(spark, ROWS).repartition(3))
    simulate_executor_loss(spark)
    first_run_rows = result_df.collect()
    simulate_executor_loss(spark)
    assert len(first_run_rows) == len(ROWS)
    assert_rows_equal(result_df.collect(), first_run_rows)
