"""Tests for the overview report on tables with missing or unreadable data."""

from tests.helpers import stored
from tests.odd_tables import corrupt_column_chunk, to_parquet_bytes
from widesift.operators.profile import profile_columns, summarise_target
from widesift.plans.first_look import write_overview_report
from widesift.sources.tables import create_local_df


def collect_metrics(report) -> dict:
    return {tuple(row[:3]): row.metric_value for row in report.collect()}


def collect_sections(report) -> set:
    return {section for section, _, _ in collect_metrics(report)}


def test_omits_sections_without_columns(spark, output):
    df = create_local_df(spark, [(1, "2"), (1, None)], "id1 int, f1 string")
    assert collect_sections(write_overview_report(df, "t", output)) == {
        "shape",
        "group",
        "column",
        "id",
    }
    assert summarise_target(df, "y").count() == 0


def test_omits_target_stats_when_exactly_80_percent_numeric(spark, output):
    df = create_local_df(spark, [("0",), ("0",), ("1",), ("1",), (None,)], "y string")
    report = write_overview_report(df, "t", output)
    assert collect_sections(report) == {
        "shape",
        "group",
        "column",
        "target",
        "target_value",
    }
    assert collect_metrics(report)["target_value", "0", "pct"] == 40
    assert summarise_target(df, "y").collect() == [("string", 5, 1, 4, False)]


def test_reports_columns_that_cannot_be_profiled(spark, tmp_path, output):
    # Column f2 is deliberately corrupted for this test.
    columns = {
        "y": [0, 1, 1],
        "f1": [1.0, 2.0, 2.1],
        "f2": [3.0, 1.0, 2.0],
        "f3": [[1], [], None],
    }
    path = tmp_path / "table.parquet"
    path.write_bytes(corrupt_column_chunk(to_parquet_bytes(columns), column=2))

    metrics = collect_metrics(
        write_overview_report(spark.read.parquet(str(path)), "t", output)
    )
    assert sorted(row["column_name"] for row in stored(output, "skipped_columns")) == [
        "f2",
        "f3",
    ]
    assert metrics["column", "f1", "n_distinct"] == 3
    assert metrics["column", "f3", "non_null"] == 2
    assert metrics["target_stats", "y", "median"] == 1
    assert metrics["correlation", "y|f1", "corr"] > 0.99


def test_profile_handles_column_name_collisions(spark):
    df = create_local_df(
        spark,
        [("1", "1", b"\x01", 2**53), ("1", "x", b"\x02", 2**53 + 1)],
        "cell string, `it's \\ odd.name` string, text binary, column_name bigint",
    )
    profile = profile_columns(df, df.columns).select(
        "column_name", "n_distinct", "n_parsed"
    )
    assert sorted(profile.collect()) == [
        ("cell", 1, 2),
        ("column_name", 2, 2),
        ("it's \\ odd.name", 2, 1),
        ("text", 2, 0),
    ]
