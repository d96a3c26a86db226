"""Tests that training scans and parses raw features once and matches direct imputation."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, udf

from widesift.functions import arrow_numbers
from widesift.learning.examples import prepare_examples
from widesift.learning.settings import Settings
from widesift.operators import sampling
from widesift.operators.key_filter import might_contain
from widesift.operators.preprocessing import FeatureStats, Preprocessor
from widesift.plans import modelling
from widesift.sources.tables import create_local_df

MINIMAL_SETTINGS = Settings(
    n_folds=2, n_trees=2, forest_depth=2, n_rounds=1, max_iterations=1
)
JOBS = [
    modelling.gradient_boosting,
    modelling.cumulative_importance,
    modelling.feature_importance,
    modelling.compare_models,
    modelling.top_features,
    modelling.retrain_top_features,
    modelling.decision_thresholds,
    modelling.boosting_round_curve,
    modelling.fold_score_summary,
    modelling.learning_curve,
]


@pytest.fixture(scope="module")
def table(spark):
    # Synthetic values, most deliberately invalid; two contain the delimiters used to join strings.
    raw_values = [
        "1.5",
        None,
        "",
        "\x1e",
        "2\x1f3",
        "-0.0",
        "inf",
        " 7 ",
        "1,000",
        "4e0",
    ]
    rows = [
        (min(i, 30), "01x"[i % 3], i / 4 if i % 7 else None, raw_values[i % 10], "junk")
        for i in range(60)
    ]
    return create_local_df(
        spark, rows, "id1 int, y string, f1 double, f2 string, f3 string"
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_reads_each_raw_value_once(spark, monkeypatch, job):
    read_count = spark.sparkContext.accumulator(0)
    count_udf = udf(lambda key: read_count.add(1) or str(key % 6), "string")
    df = spark.range(0, 60, 1, 1).selectExpr("id AS id1", "id % 2 AS y")
    monkeypatch.setattr(
        modelling, "read_table", lambda *_: df.withColumn("f1", count_udf("id1"))
    )
    assert job(spark, "", settings=MINIMAL_SETTINGS).collect()
    assert read_count.value == 60


@pytest.mark.parametrize(
    ("hot_from", "given"),
    [(100, None), (5, Preprocessor({"f3": 9.0, "f1": -1.0, "f2": 0.5}))],
)
def test_examples_preserve_sampling_ids_and_feature_values(
    table, monkeypatch, hot_from, given
):
    def to_multiset(df):
        return Counter(
            (row_id, np.array(values).tobytes()) for row_id, values in df.collect()
        )

    monkeypatch.setattr(sampling, "HOT_KEY_ROWS", hot_from)
    examples = prepare_examples(table, preprocessor=given)
    with_ids_df = sampling.Lottery.for_labels(table).issue(table).filter("y != 'x'")
    expected = examples.preprocessor.transform(
        with_ids_df, [sampling.SAMPLING_ID]
    ).drop("n_filled")
    assert to_multiset(
        examples.rows.select(sampling.SAMPLING_ID, vector_to_array("features"))
    ) == to_multiset(expected)
    assert given or examples.facts[1] == FeatureStats("f2", 60, 54, 24, 2.75)


def test_packed_rows_are_compact_and_round_trip_losslessly(monkeypatch):
    monkeypatch.setattr(arrow_numbers, "_HELD_BYTES", 40)
    matrix = np.zeros((5, 99))
    matrix[1, :4], matrix[4, -1] = [-0.0, np.nan, 5e-324, 0.1], 7
    packed = arrow_numbers.pack_rows(matrix)
    batches = arrow_numbers.buffer_batches([packed[:1], packed[1:3], packed[3:]])
    assert packed.nbytes < matrix.nbytes / 10
    assert (
        b"".join(arrow_numbers.unpack_rows(b, 99).tobytes() for b in batches)
        == matrix.tobytes()
    )


def test_might_contain_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 5000, 50).toDF("held")
    hit_df = spark.range(5000).filter(
        might_contain(keys_df, col("held"), col("id"), words=64)
    )
    hit_ids = {row.id for row in hit_df.collect()}
    assert hit_ids >= set(range(0, 5000, 50)) and len(hit_ids) < 150
