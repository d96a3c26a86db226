"""Tests for numeric parsing, column roles and logical column sizes."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from widesift.errors import DataError
from widesift.functions.columns import DEFAULT_ROLES, Roles
from widesift.functions.numbers import (
    binary_label,
    double_array,
    parse_text,
    parse_columns_to_array,
)
from widesift.operators.profile import logical_sizes
from widesift.plans.impressions import select_numeric
from widesift.sources.tables import TRAIN, read_table, create_local_df

# The valid and invalid inputs below are synthetic test data.
VALID_NUMBER_CASES = {
    "0": 0.0,
    "0.00": 0.0,
    "1.0": 1.0,
    " 2.5 ": 2.5,
    "\t3.\r\n\f": 3.0,
    "+.5": 0.5,
    "007": 7.0,
    "2E-1": 0.2,
    "0.1000000000000000055511151231257827": 0.1,
    "1e-999": 0.0,
    "1e999": math.inf,
    "9" * 400: math.inf,
    " +INF": math.inf,
    "-Infinity": -math.inf,
}
INVALID_NUMBER_STRINGS = [
    *(
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "1 2",
        "--1",
        "NA",
        "NaN",
        "True",
        "12%",
        "infinit",
    ),
    *("1,000", "1_000", "1d", "1f", "0x1p3", "1\x00", "1 ", " 1", "１", "−1"),
    "1" * 50_000 + "x",
    None,
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_text_accepts_only_ascii_decimals_and_infinities(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    expected = {**VALID_NUMBER_CASES, **dict.fromkeys(INVALID_NUMBER_STRINGS)}
    df = create_local_df(spark, [(text,) for text in expected], "text string")
    assert dict(df.select("text", parse_text(col("text"))).collect()) == expected


def test_parse_columns_handles_any_type_and_name_and_preserves_order(spark):
    df = create_local_df(
        spark,
        [("1e1", 2, math.nan, Decimal("0.25"), True, date(2024, 3, 1), "x", [1])],
        "`a.b` string, `it's` int, c double, d decimal(5,2), e boolean, f date, `g``` string,"
        " h array<int>",
    )
    [(values,)] = df.select(parse_columns_to_array(df, df.columns[::-1])).collect()
    assert values == [None, None, None, 1.0, 0.25, None, 2.0, 10.0]


def test_binary_label_accepts_any_numeric_format_of_0_or_1(spark):
    expected = {"1": 1, "1e0": 1, " 0": 0, "-0": 0, "2": None, "True": None, None: None}
    df = create_local_df(spark, [(text,) for text in expected], "y string")
    assert dict(df.select("y", binary_label(df, "y")).collect()) == expected


def test_double_array_preserves_precision(spark):
    values = [0.1 + 0.2, -1e-300, 1.7976931348623157e308, 5e-324, 1e22]
    assert spark.range(1).select(double_array(values)).first()[0] == values


def test_feature_groups_match_documented_sizes(spark, small_dir):
    groups = DEFAULT_ROLES.groups(read_table(spark, small_dir, TRAIN))
    assert [len(names) for names in groups.values()] == [12, 72, 66, 48, 111, 57, 5, 1]


def test_features_exclude_key_and_target(spark):
    df = create_local_df(
        spark, [], "file_no int, fraud string, fee double, Fine double"
    )
    assert Roles(target="fraud", key="file_no").features(df) == ["fee"]


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [("id1 int, f1 int", "target"), ("id1 int, y int", "no feature")],
)
def test_require_trainable_raises_on_missing_target_or_features(
    spark, schema, complaint
):
    with pytest.raises(DataError, match=complaint):
        DEFAULT_ROLES.require_trainable(create_local_df(spark, [], schema))


def test_training_requires_two_distinct_labels_but_no_key(spark):
    DEFAULT_ROLES.require_trainable(create_local_df(spark, [], "y int, f1 int"))
    with pytest.raises(DataError, match="Two different labels"):
        Roles(labels=(1, 1.0))


def test_select_numeric_excludes_string_columns(spark, odd_dir):
    expected = [
        "id1",
        "id2",
        "id3",
        "f1",
        "f2",
        "f3",
        "f4",
        "f61",
        "f315",
        "f318",
        "f319",
    ]
    assert select_numeric(spark, odd_dir).columns == expected


def test_logical_size_of_nested_value_sums_its_elements(spark):
    df = spark.sql(
        """SELECT array(array('ab', NULL), NULL, array('é')) AS lists, map('k', 1L) AS pairs,
            named_struct('on', true, 'price', 1.5BD, 'none', CAST(NULL AS INT)) AS `a record`,
            double('NaN') AS nan, CAST(NULL AS ARRAY<INT>) AS nothing"""
    )
    sizes = dict(logical_sizes(df).select("column_name", "total_bytes").collect())
    assert sizes == {"lists": 4, "pairs": 9, "a record": 17, "nan": 8, "nothing": 0}
