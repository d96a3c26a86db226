"""Tests that versioned tables merge batches idempotently and recover from interrupted merges."""

from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.errors import SparkRuntimeException

from tests import odd_tables
from tests.helpers import assert_matches_sql, assert_rows_equal
from widesift.operators import merged_table
from widesift.operators.batches import build_range_filters
from widesift.operators.merged_table import VersionedTable, hash_partition
from widesift.plans.daily_profile import DailyProfile, incremental_profile_merge
from widesift.plans.daily_profile_sql import DAILY_PROFILE
from widesift.sources.storage import HadoopPath
from widesift.sources.tables import TRAIN, create_local_df

SCHEMA = "key string, n bigint"


def test_add_is_idempotent_across_restarts(spark, output):
    counts = create_local_df(spark, [("a", 1), (None, 2)], SCHEMA)
    for batch_id in (1, 11, 1, 11):
        VersionedTable(spark, output, SCHEMA).add(batch_id, counts, ["key"])
    assert_rows_equal(
        VersionedTable(spark, output, SCHEMA).read(), [("a", 2), (None, 4)]
    )


def test_upsert_replaces_matched_rows_and_keeps_unmatched_rows(spark, output):
    table = VersionedTable(spark, output, SCHEMA)
    table.upsert(
        "first", create_local_df(spark, [("a", 5), (None, 5)], SCHEMA), ["key"]
    )
    table.upsert(
        "second", create_local_df(spark, [("b", 1), (None, 1)], SCHEMA), ["key"]
    )
    assert_rows_equal(table.read(), [("a", 5), ("b", 1), (None, 1)])


def test_failed_merge_preserves_last_version_and_can_be_retried(spark, output):
    table = VersionedTable(spark, output, SCHEMA)
    counts = create_local_df(spark, [("a", 1)], SCHEMA)
    table.add(0, counts, ["key"])
    with pytest.raises(SparkRuntimeException):
        table.merge(
            1, counts, lambda df, _: df.selectExpr("key", "bigint(raise_error(key)) n")
        )
    assert table.read().collect() == [("a", 1)]
    table.add(1, counts, ["key"])
    assert table.read().collect() == [("a", 2)]


def test_writer_deletes_only_its_own_old_versions(spark, output):
    counts = create_local_df(spark, [("a", 1)], SCHEMA)
    VersionedTable(spark, output, SCHEMA).add("earlier", counts, ["key"])
    table = VersionedTable(spark, output, SCHEMA)
    for batch_id in "xyz":
        table.add(batch_id, counts, ["key"])
    versions = sorted(
        path.parent.name for path in Path(output).glob("versions/*/part=*")
    )
    assert [name.partition("-")[2] for name in versions] == ["earlier", "y", "z"]


def test_partitioned_table_rewrites_only_affected_partitions(spark, output):
    table = VersionedTable(spark, output, SCHEMA, split_by=hash_partition("key"))
    table.add(
        0,
        create_local_df(spark, [("cold", 1), ("busy", 1), (None, 1)], SCHEMA),
        ["key"],
    )
    for batch_id in (1, 2, 3):
        table.add(batch_id, create_local_df(spark, [("busy", 1)], SCHEMA), ["key"])
    table.add(4, create_local_df(spark, [], SCHEMA), ["key"])
    batch_id_expr = "int(regexp_extract(input_file_name(), '-([0-9]+)/part=', 1))"
    df = table.read().selectExpr("*", batch_id_expr)
    assert_rows_equal(df, [("cold", 1, 0), ("busy", 4, 3), (None, 1, 0)])


def test_append_compacts_segments_without_listing_commits(spark, output, monkeypatch):
    listed_uris, original_names = [], HadoopPath.names
    monkeypatch.setattr(
        HadoopPath,
        "names",
        lambda folder: listed_uris.append(folder.uri()) or original_names(folder),
    )
    monkeypatch.setattr(merged_table, "MAX_SEGMENTS", 2)
    for batch_id, n_folders in enumerate([1, 2, 1, 2, 1]):
        table = VersionedTable(spark, output, SCHEMA)
        table.append(
            batch_id, create_local_df(spark, [("a", batch_id)], SCHEMA), order="n"
        )
        assert (
            len({Path(file).parent for file in table.read().inputFiles()}) == n_folders
        )
    assert sorted(row.n for row in table.read().collect()) == list(
        range(table.n_merges())
    )
    assert all("/versions/" in uri for uri in listed_uris)


def test_rejects_path_traversal_in_batch_id(spark, output):
    with pytest.raises(ValueError, match="file name"):
        VersionedTable(spark, output, SCHEMA).add(
            "x/../../y", create_local_df(spark, [], SCHEMA), []
        )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("date", [date.min, date(2024, 3, 1), date.max, None]),
        ("bigint", [-(2**63), 0, 2**63 - 1]),
        ("int", [7, 7]),
    ],
)
def test_range_filters_select_each_row_once_in_order(spark, kind, values):
    df = create_local_df(spark, [(value,) for value in values], f"at {kind}")
    batches = map(df.filter, build_range_filters(df, "at", 3).values())
    assert [row.at for batch in batches for row in batch.collect()] == values


def test_incremental_profile_counts_each_row_exactly_once(
    spark, tmp_path, output, monkeypatch
):
    rows = odd_tables.make_all_tables()[TRAIN]
    cutoff_date = date(2024, 3, 11)
    is_initial = pc.and_(
        pc.less_equal(rows["id5"], cutoff_date), pc.less(rows["id3"], 8)
    ).fill_null(False)
    initial_rows = rows.filter(is_initial)
    late_rows = rows.filter(pc.invert(is_initial))
    assert {cutoff_date, date(2024, 3, 12), None} <= set(late_rows["id5"].to_pylist())
    merged_counts = []
    original_merge = DailyProfile.merge

    def merge_and_fail_once(profile, batch_id, batch_df):
        merged_counts.append(batch_df.count())
        original_merge(profile, batch_id, batch_df)
        if len(merged_counts) == 1:
            raise InterruptedError

    def run_and_count_merged() -> int:
        count_before = sum(merged_counts)
        assert_matches_sql(
            incremental_profile_merge(spark, tmp_path, output), DAILY_PROFILE, tmp_path
        )
        return sum(merged_counts) - count_before

    monkeypatch.setattr(DailyProfile, "merge", merge_and_fail_once)
    odd_tables.write_part(tmp_path, TRAIN, 0, initial_rows)
    with pytest.raises(InterruptedError):
        run_and_count_merged()
    run_and_count_merged()
    odd_tables.write_part(tmp_path, TRAIN, "[1] late", late_rows)
    assert [run_and_count_merged(), run_and_count_merged()] == [len(late_rows), 0]

    odd_tables.write_part(tmp_path, TRAIN, 0, initial_rows.slice(50))
    assert run_and_count_merged() == len(rows) - 50
