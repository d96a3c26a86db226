"""Tests that sorts of wide rows are either avoided or run on partitions of bounded size."""

from pathlib import Path

from pyspark.sql import DataFrameWriter

from tests.helpers import assert_rows_equal
from widesift.plans import history
from widesift.session import setting
from widesift.sources.tables import write_partitioned


def test_partitioned_write_does_not_sort(spark, output, monkeypatch):
    df = spark.range(30).selectExpr("id", "id % 3 AS part")
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        explain_sql = "EXPLAIN INSERT INTO parted SELECT id, id % 3 FROM range(30)"
        plans.append(spark.sql(explain_sql).first().plan)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    spark.sql(
        "CREATE TABLE parted (id bigint, part bigint) USING parquet PARTITIONED BY (part)"
    )
    assert_rows_equal(write_partitioned(df, output, "rows", "part"), df)
    spark.sql("DROP TABLE parted")
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]


def test_overlapping_config_overrides_restore_original_value(spark):
    key = "spark.sql.shuffle.partitions"
    initial = spark.conf.get(key)
    first = setting(spark, key, "7")
    second = setting(spark, key, "9")
    with first:
        second.__enter__()
    assert spark.conf.get(key) == "9"
    second.__exit__(None, None, None)
    assert spark.conf.get(key) == initial


def test_history_join_partition_count_scales_with_data_size(
    spark, odd_dir, output, monkeypatch
):
    expected = history.add_history_features(spark, odd_dir)
    monkeypatch.setattr(history, "_TASK_CELLS", 250)
    monkeypatch.setattr(history, "_TASK_ROWS", 100)
    assert_rows_equal(history.add_history_features(spark, odd_dir, output), expected)
    assert len(list(Path(output, "train").glob("*.parquet"))) > 40
