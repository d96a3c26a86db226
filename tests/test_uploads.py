"""Tests for auditing and loading uploads with schema drift, corrupt files and replaced files."""

import json
import math
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import odd_tables
from tests.helpers import assert_rows_equal, sorted_rows, stored
from tests.odd_tables import to_parquet_bytes
from widesift.plans import uploads
from widesift.plans.dataset_audit import audit_folder
from widesift.sources.drifting_files import decode_files
from widesift.sources.parquet_files import (
    InspectionDepth,
    inspect_contents,
    read_footers,
)
from widesift.sources.stored_types import stored_types
from widesift.sources.tables import UPLOADS, read_table, create_local_df


def cell_bytes(cell: pa.Scalar) -> int:
    if not cell.is_valid:
        return 0
    if pa.types.is_struct(cell.type):
        return sum(map(cell_bytes, cell.values()))
    if pa.types.is_list(cell.type):
        return sum(map(cell_bytes, cell.values))
    if pa.types.is_string(cell.type):
        return len(cell.as_py().encode())
    return max(cell.type.bit_width // 8, 1)


def reference_audit(upload: dict) -> tuple:
    content = upload["file_bytes"]
    key = (upload["file_id"], upload["folder"], upload["file_name"])
    size_mib = len(content) / 2**20
    try:
        file = pq.ParquetFile(pa.BufferReader(content))
    except (pa.ArrowException, OSError):
        return *key, "bad_footer", size_mib, None, None, None, None
    counts = file.metadata.num_rows, len(file.schema_arrow), file.num_row_groups
    if not counts[0]:
        return *key, "ok", size_mib, *counts, None
    try:
        sample = file.read_row_group(0).slice(0, 1000)
    except (pa.ArrowException, OSError):
        return *key, "bad_data", size_mib, *counts, None
    sample_bytes = sum(cell_bytes(cell) for column in sample.columns for cell in column)
    return *key, "ok", size_mib, *counts, sample_bytes / len(sample) * counts[0]


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_audit_matches_pyarrow_reference(spark, request, folder, output):
    data_dir = request.getfixturevalue(folder)
    files = stored(data_dir, "landing_files.parquet")
    expected = [
        reference_audit(f) for f in files if f["file_name"].endswith(".parquet")
    ]
    audit_df = uploads.audit_landing_files(spark, data_dir, output)
    assert_rows_equal(
        audit_df.withColumn("est_gib", audit_df.est_gib * 2**30), expected
    )

    errors = stored(output, "errors")
    assert {e["file_id"] for e in errors} == {
        row[0] for row in expected if row[3] != "ok"
    }
    assert all(e["error"] for e in errors)
    assert len(stored(output, "columns")) == sum(row[6] or 0 for row in expected)
    assert len(stored(output, "previews")) == sum(
        min(r[5], 3) for r in expected if r[3] == "ok"
    )


def test_footer_stats_count_only_current_versions(spark, odd_dir):
    assert sorted_rows(uploads.footer_stats(spark, odd_dir)) == [
        ("events", 1, 0, 0, 2, 1, 2, 3, 3),
        ("impressions", 7, 1, 1, 7504, 12, 2500, 2, 6),
        ("impressions2", 1, 0, 0, 3, 1, 3, 4, 4),
        ("transactions", 3, 3, 0, 0, 0, None, None, None),
    ]


def test_file_schemas_lists_top_level_columns_of_readable_footers(spark, odd_dir):
    columns = sorted_rows(uploads.file_schemas(spark, odd_dir))
    assert {row[0] for row in columns} == {1, 2, 3, 4, 5, 6, 8, 9, 10, 11}
    nested = [row[1:] for row in columns if row[0] == 11]
    assert nested == [
        (1, "id_event", "bigint"),
        (2, "tags", "array"),
        (3, "device", "struct"),
    ]


def test_schema_drift_reports_file_ratios_dates_and_type_conflicts(spark, odd_dir):
    drift_df = (
        uploads.schema_drift(spark, odd_dir)
        .filter("feed = 'impressions'")
        .selectExpr(
            "* EXCEPT (feed, first_seen, last_seen)",
            "day(first_seen)",
            "day(last_seen)",
        )
    )
    assert_rows_equal(
        drift_df.filter("column_name IN ('id1', 'f14')"),
        [
            ("id1", "bigint", 5, 5 / 6, True, 10, 12),
            ("id1", "string", 1, 1 / 6, True, 10, 10),
            ("f14", "double", 1, 1 / 6, False, 10, 10),
        ],
    )


def test_previews_are_strict_json_from_the_first_row_group(spark, odd_dir):
    previews = {
        (r.file_id, r.row_index): r
        for r in uploads.preview_rows(spark, odd_dir).collect()
    }
    assert {file_id for file_id, _ in previews} == {1, 2, 3, 5, 6, 8, 10, 11}
    assert sorted(index for file_id, index in previews if file_id == 5) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert [previews[1, index][2:4] for index in range(3)] == [
        (1, 0),
        (2, 2),
        (None, 1),
    ]
    assert previews[2, 0].first_id is None
    assert json.loads(previews[1, 1].row_json) == {
        "id1": 2,
        "y": None,
        "f1": "NaN",
        "f13": "1d",
    }
    assert json.loads(previews[11, 0].row_json)["device"] == {"kind": "tv"}


def test_inspect_contents_handles_uncommon_arrow_types(spark):
    columns = {
        "coded": (pa.array(["ab", None]).dictionary_encode(), "string", 2),
        "large": (pa.array(["é", ""], pa.large_string()), "string", 2),
        "raw": (pa.array([b"\xff\x00", None]), "binary", 2),
        "pairs": (
            pa.array([[("k", 1)], None], pa.map_(pa.string(), pa.int32())),
            "map",
            5,
        ),
        "price": (pa.array([Decimal("1.5"), None]), "decimal", 16),
        "day": (pa.array([date(2024, 3, 1), None]), "date", 4),
        "far": (pa.array([2**62, None], pa.timestamp("us")), "timestamp", 8),
        "tiny": (pa.array([1, 2], pa.int8()), "other", 2),
        "flag": (pa.array([True, None]), "boolean", 1),
        "void": (pa.nulls(2), "other", 0),
    }
    content = to_parquet_bytes(
        {name: values for name, (values, _, _) in columns.items()}
    )
    depth = InspectionDepth(
        preview_rows=5, preview_later_groups=False, check_first_group=True
    )
    info = inspect_contents(
        create_local_df(spark, [(content,)], "file_bytes binary"), depth
    ).first()
    assert [col.type_name for col in info.columns] == [
        dtype for _, dtype, _ in columns.values()
    ]
    assert info.bytes_per_row == sum(size for _, _, size in columns.values()) / 2
    assert [list(json.loads(row.row_json)) for row in info.preview] == [
        list(columns)
    ] * 2
    assert [row.n_missing for row in info.preview] == [1, 8]


def test_jobs_tolerate_unknown_time_zones_and_duplicate_columns(
    spark, odd_dir, tmp_path, output
):
    timestamps = pa.array([0], pa.timestamp("us", tz="Pacific Standard Time"))
    columns = [
        timestamps,
        pa.array([1]),
        pa.StructArray.from_arrays([timestamps], ["at"]),
    ]
    content = to_parquet_bytes(
        pa.Table.from_arrays(columns, ["twice", "twice", "nested"])
    )
    baseline = odd_tables.make_uploads_table()
    new_upload = {**baseline.to_pylist()[0], "file_id": 99, "file_bytes": content}
    odd_tables.write_part(tmp_path, UPLOADS, 0, baseline)
    odd_tables.write_part(
        tmp_path, UPLOADS, 1, pa.Table.from_pylist([new_upload], baseline.schema)
    )

    audit_df = uploads.audit_landing_files(spark, tmp_path)
    assert_rows_equal(
        audit_df.filter("file_id != 99"), uploads.audit_landing_files(spark, odd_dir)
    )
    assert audit_df.filter("file_id = 99").select("status", "est_gib").first() == (
        "ok",
        24 / 2**30,
    )
    preview = uploads.preview_rows(spark, tmp_path).filter("file_id = 99").first()
    [(_, timestamp), (name, value), _] = json.loads(
        preview.row_json, object_pairs_hook=list
    )
    assert timestamp.startswith("1970-01-01") and (name, value) == ("twice", 1)

    (tmp_path / "zoned.parquet").write_bytes(content)
    report_df = audit_folder(spark, str(tmp_path), output).select(
        "table_name", "n_rows"
    )
    assert_rows_equal(report_df, [("zoned", 1), (UPLOADS, 18)])


def test_stored_types_use_parquet_schema_not_writer_types():
    expected = {
        pa.int8(): "int8",
        pa.uint64(): "uint64",
        pa.bool_(): "boolean",
        pa.float32(): "float",
        pa.large_binary(): "binary",
        pa.date32(): "date",
        pa.decimal128(12, 2): "decimal(12,2)",
        pa.timestamp("s"): "timestamp(ms)",
        pa.timestamp("ns", "Asia/Tokyo"): "timestamp(ns,utc)",
        pa.duration("us"): "int64",
        pa.dictionary(pa.int32(), pa.string()): "string",
        pa.map_(pa.string(), pa.large_list(pa.int16())): "map<string,array<int16>>",
        pa.struct(
            {"A": pa.int8(), "b": pa.list_(pa.int8(), 2)}
        ): "struct<A:int8,b:array<int8>>",
    }
    content = to_parquet_bytes({str(dtype): pa.array([], dtype) for dtype in expected})
    assert stored_types(pq.ParquetFile(pa.BufferReader(content))) == list(
        expected.values()
    )


def test_layouts_count_every_readable_upload(spark, odd_dir, output):
    layouts = {
        row.first_file_id: row
        for row in uploads.exact_file_layouts(spark, odd_dir, output).collect()
    }
    counts = {
        first_file_id: (row.n_files, row.n_rows)
        for first_file_id, row in layouts.items()
    }
    assert counts == {
        1: (2, 6),
        2: (1, 1),
        3: (4, 10_000),
        9: (1, 0),
        10: (1, 3),
        11: (1, 2),
    }
    assert layouts[11].stored_types == ["int64", "array<string>", "struct<kind:string>"]
    assert "decimal(2,2)" in {row["stored_type"] for row in stored(output, "columns")}
    assert sorted(row["file_id"] for row in stored(output, "errors")) == [7, 14, 15, 16]


def test_feed_load_resolves_columns_by_name_and_quarantines_bad_files(
    spark, odd_dir, output
):
    uploads.load_landing_impressions(spark, odd_dir, output)
    reloaded_df = uploads.load_landing_impressions(spark, odd_dir, output)
    expected = [
        (1, 0, 1, None, None, "1", 0.5, 2.0),
        (1, 1, 2, None, None, None, None, None),
        (1, 2, None, None, None, " 0", None, 10.0),
        (2, 0, None, 7, None, None, 0.5, 0.3),
        *((3, i, i, None, None, "0", None, None) for i in range(2500)),
    ]
    assert_rows_equal(reloaded_df, expected)
    assert sorted(row["file_id"] for row in stored(output, "quarantine")) == [4, 5, 7]


def test_decode_files_casts_numeric_types(spark):
    content = to_parquet_bytes(
        {
            "id1": pa.array([2**63, 5], pa.uint64()),
            "y": pa.array(["1", "1"]).dictionary_encode(),
            "f1": pa.array([0.5, -math.inf], pa.float32()),
            "f13": [2**60 + 1, None],
        }
    )
    df = create_local_df(spark, [(1, content)], "file_id bigint, file_bytes binary")
    rows = (
        decode_files(df, uploads.IMPRESSIONS_SPEC)
        .select("id1", "y", "f1", "f13")
        .collect()
    )
    assert rows == [(None, "1", 0.5, 2.0**60), (5, "1", None, None)]


def test_catalogue_upsert_is_order_independent_and_idempotent(spark, odd_dir, output):
    expected = uploads.audit_catalog_upsert(spark, odd_dir)
    readable_by_id = dict(expected.select("file_id", "is_readable").collect())
    assert sorted(readable_by_id) == [1, 2, 3, 4, 5, 7, 9, 10, 11, 14, 15, 16]
    assert sorted(file_id for file_id, ok in readable_by_id.items() if not ok) == [
        7,
        14,
        15,
        16,
    ]

    files_df = read_table(spark, odd_dir, UPLOADS)
    catalogue = uploads.open_catalogue(spark, output)
    batches = {
        "late": "file_id > 6",
        "early": "file_id <= 6",
        "repeat": "file_id IN (6, 8)",
    }
    for batch_id, condition in batches.items():
        uploads.merge_uploads(catalogue, batch_id, files_df.filter(condition))
    assert_rows_equal(catalogue.read(), expected)


def test_incremental_run_reads_only_new_uploads(
    spark, odd_dir, tmp_path, output, monkeypatch
):
    files = odd_tables.make_uploads_table()
    late_ids = [3, 15, 16]
    expected = uploads.audit_catalog_upsert(spark, odd_dir)
    first_batch = files.filter(
        [file_id not in late_ids for file_id in files["file_id"].to_pylist()]
    )
    odd_tables.write_part(tmp_path, UPLOADS, 0, first_batch)
    uploads.audit_catalog_upsert(spark, tmp_path, output)
    opened_ids = []

    def read_footers_spy(batch_df):
        opened_ids.extend(row.file_id for row in batch_df.collect())
        return read_footers(batch_df)

    monkeypatch.setattr(uploads, "read_footers", read_footers_spy)
    odd_tables.write_part(tmp_path, UPLOADS, 0, files)
    for _ in range(2):
        assert_rows_equal(
            uploads.audit_catalog_upsert(spark, tmp_path, output), expected
        )
        assert opened_ids == late_ids
