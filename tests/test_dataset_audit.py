"""Tests for auditing a folder of Parquet tables."""

import json

import pyarrow.parquet as pq

from tests.helpers import assert_rows_equal, stored
from tests.odd_tables import corrupt_column_chunk, to_parquet_bytes
from widesift.plans.dataset_audit import audit_dataset, audit_folder
from widesift.sources.tables import DATA_TABLES, table_path


def test_audit_reports_corrupt_files_and_continues(spark, tmp_path, output):
    # The corrupt files are synthetic. Only the first row group has short notes.
    valid = to_parquet_bytes(
        {"id": range(6), "note": ["ab"] * 4 + ["long" * 9] * 2}, row_group_size=4
    )
    files = {
        "_single file.parquet": valid,
        "parts.parquet/_day=1/hour=2/part 0%.parquet": valid,
        "parts.parquet/_day=2/part-0.parquet": corrupt_column_chunk(valid),
        "parts.parquet/zero.parquet": b"",
        "parts.parquet/_SUCCESS": b"",
        "parts.parquet/_temporary/0/part-0.parquet": valid,
        "hollow.parquet/.crc": b"x",
        "cut.parquet": valid[:50],
        "notes.csv": b"id\n1\n",
        "elsewhere/deep.parquet": valid,
    }
    folder = tmp_path / "my data"
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)

    report = audit_folder(spark, str(folder), output)
    sizes_in_bytes = {
        "size_mib": report.size_mib * 2**20,
        "est_gib": report.est_gib * 2**30,
    }
    assert_rows_equal(
        report.withColumns(sizes_in_bytes),
        [
            ("_single file", 1, 0, float(len(valid)), 6, 2, 2, 60.0),
            ("parts", 3, 1, 2.0 * len(valid), 12, 2, 4, 60.0),
            ("hollow", 0, 0, 0.0, 0, None, 0, 0.0),
            ("cut", 1, 1, 50.0, 0, None, 0, 0.0),
        ],
    )
    error_statuses = sorted(
        file["status"] for file in stored(output, "files") if file["error"]
    )
    assert error_statuses == ["bad_data", "bad_footer", "bad_footer"]
    assert len(stored(output, "columns")) == 6
    preview_ids = [
        json.loads(row["row_json"])["id"] for row in stored(output, "previews")
    ]
    assert sorted(preview_ids) == [0, 0, 1, 1, 2, 2]


def test_footer_counts_match_tables_and_rerun_overwrites_output(
    spark, small_dir, tmp_path, output
):
    report = audit_dataset(spark, small_dir, output).select(
        "table_name", "n_rows", "n_columns"
    )
    shapes = [
        (name, *pq.read_table(table_path(small_dir, name)).shape)
        for name in DATA_TABLES
    ]
    assert_rows_equal(report, shapes)

    assert audit_folder(spark, str(tmp_path), output).count() == 0
    assert stored(output, "report") == stored(output, "columns") == []
