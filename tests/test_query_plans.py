"""Regression tests for physical plans, which determine how jobs scale to large tables."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from widesift.learning.examples import prepare_examples
from widesift.operators.batches import build_range_filters
from widesift.plans import (
    dataset_audit,
    keys,
    preparation,
    profiling,
    screening,
    uploads,
)
from widesift.sources.tables import TRAIN, read_table, spread
from widesift.sources.workspace import get_shared_folder


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.debug.maxToStringFields", 1000)

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def scanned_columns(plan: str) -> list[list[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [re.findall(r"(\w+):", schema) for schema in schemas]


@pytest.mark.parametrize(
    "report",
    [
        profiling.column_profile,
        profiling.daily_group_missingness,
        preparation.coerce_numeric,
        screening.roc_auc,
        screening.target_correlation,
        keys.id_overlap,
        keys.offer_class_balance,
        uploads.file_inventory,
    ],
)
def test_reports_avoid_python_udfs_and_cross_joins(spark, small_dir, plan_of, report):
    plan = plan_of(report(spark, small_dir))
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )


def test_column_profile_scans_each_column_once_within_codegen_limit(
    spark, small_dir, plan_of
):
    scans = scanned_columns(plan_of(profiling.column_profile(spark, small_dir)))
    assert sorted(sum(scans, [])) == sorted(read_table(spark, small_dir, TRAIN).columns)
    assert max(map(len, scans)) <= int(spark.conf.get("spark.sql.codegen.maxFields"))


def test_auc_by_offer_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(screening.auc_by_offer(spark, small_dir))
    assert scanned_columns(plan) == [["id3", "y", "f1"]]


def test_top_values_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        profiling.top_values(spark, small_dir)
    )


def test_exact_medians_do_not_broadcast_values(spark, small_dir, plan_of):
    assert "Broadcast" not in plan_of(preparation.column_medians(spark, small_dir))


def test_quartiles_broadcast_range_offsets_but_not_values(spark, small_dir, plan_of):
    plan = plan_of(preparation.imputation_effect(spark, small_dir))
    broadcasts = re.findall(r"\) BroadcastExchange\nInput.*", plan)
    assert broadcasts and not any(
        re.search(r"\bvalue#", columns) for columns in broadcasts
    )


def test_file_contents_are_not_shuffled(spark, small_dir, plan_of):
    plan = plan_of(uploads.schema_drift(spark, small_dir))
    exchanges = re.findall(r"\) Exchange\n(Input.*)", plan)
    assert exchanges and not any("file_bytes" in columns for columns in exchanges)


def test_feed_filter_is_pushed_down_and_files_are_decoded_without_shuffle(
    spark, small_dir, plan_of, configure, monkeypatch
):
    plans = []
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(uploads, "spread", lambda df: df)
    monkeypatch.setattr(
        uploads, "checkpoint", lambda df: plans.append(plan_of(df)) or df
    )
    uploads.load_landing_impressions(spark, small_dir)
    [decode_plan] = [plan for plan in plans if "MapInArrow" in plan]
    assert (
        "Exchange" not in decode_plan
        and "StringStartsWith(folder,impressions/)" in decode_plan
    )


def test_size_estimate_does_not_explode_rows(spark, small_dir, plan_of):
    assert "Generate" not in plan_of(dataset_audit.size_estimate(spark, small_dir))


def test_prepare_examples_scans_once_and_shuffles_once(spark, odd_dir, plan_of):
    examples = prepare_examples(
        read_table(spark, odd_dir, TRAIN), split=True, keep=lambda df: df
    )
    plan = plan_of(examples.rows)
    assert len(scanned_columns(plan)) == plan.count(") Exchange") == 1


def test_prepare_examples_shuffles_parsed_features_not_raw_columns(
    spark, odd_dir, plan_of
):
    keyless_df = read_table(spark, odd_dir, TRAIN).drop("id1")
    plan = plan_of(prepare_examples(keyless_df, keep=lambda df: df).rows)
    [shuffle_input] = re.findall(r"\) Exchange\n(Input.*)", plan)
    assert "features#" in shuffle_input and not re.search(r"\bf\d+#", shuffle_input)


def test_batch_filter_is_pushed_down(spark, small_dir, plan_of):
    df = read_table(spark, small_dir, TRAIN)
    for batch_df in map(df.filter, build_range_filters(df, "id5", 3).values()):
        assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(id5", plan_of(batch_df))


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism)
    assert spread(df) is df


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_uses_temp_dir_only_if_checkpoint_dir_is_unset():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    for conf in ({"spark.checkpoint.dir": "hdfs:///shared"}, {}):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
    assert checkpoint_dirs[0] == "hdfs:///shared" and Path(checkpoint_dirs[1]).is_dir()
