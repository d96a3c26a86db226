"""Tests that batched numeric value counts match parsing each cell in Spark."""

import math
from collections import Counter
from itertools import product

import pyarrow as pa

from tests.helpers import assert_rows_equal
from widesift.operators import cells
from widesift.operators.describe import tally
from widesift.sources.tables import DATA_TABLES, read_tables, create_local_df

GROUP_COLUMNS = ["column_name", "is_present"]


def test_numeric_string_parsing_matches_spark(spark):
    # Synthetic numeric strings, most of them deliberately malformed.
    tokens = ["", " ", "\t", "\x0b", "+", "-", ".", "0", "17", "e", "E-3", "inf", "d"]
    texts = ["".join(parts) for parts in product(tokens, repeat=4)]
    texts += [
        None,
        "NaN",
        "0x1p3",
        "1e999",
        "-1e-999",
        "4.9e-324",
        "١",
        "9" * 400,
        "1\n",
    ]
    texts += ["9007199254740993", "0." + "3" * 90, "1e99999999999999999999", "1\x00"]
    df = create_local_df(spark, [(text,) for text in texts], "`f.1` string")
    expected = tally(cells.unpivot_numeric(df, df.columns), GROUP_COLUMNS)
    assert set(cells.numeric_value_counts(df, df.columns).collect()) == set(
        expected.collect()
    )


def test_counts_all_column_types_without_exploding_rows(spark, odd_dir, capsys):
    for df in read_tables(spark, odd_dir, DATA_TABLES).values():
        actual = cells.numeric_value_counts(df, df.columns)
        expected = tally(cells.unpivot_numeric(df, df.columns), GROUP_COLUMNS)
        assert Counter(actual.collect()) == Counter(expected.collect())
        actual.explain()
    assert "Generate" not in capsys.readouterr().out


def test_flushing_full_buffer_preserves_counts(monkeypatch):
    monkeypatch.setattr(cells, "_HELD_VALUES", 6)
    batches = [
        pa.record_batch({"doubles": [[i % 3.0], [math.inf], [None]]}) for i in range(9)
    ]
    partial_counts = list(cells._count_partition_values(["f1"], iter(batches)))
    grouped = pa.Table.from_batches(partial_counts).group_by(["is_present", "value"])
    expected = [
        (False, None, 9),
        (True, None, 9),
        *((True, float(i), 3) for i in range(3)),
    ]
    assert len(partial_counts) > 1
    assert_rows_equal(grouped.aggregate([("weight", "sum")]), expected)
