"""Tests that samples, splits and folds have exact sizes and are independent of data layout."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, rand

from tests.helpers import sorted_rows, stored
from widesift.operators import key_filter, sampling
from widesift.operators.sampling import (
    SAMPLING_ID,
    Lottery,
    exact_samples,
    training_quotas,
)
from widesift.sources.tables import TRAIN, read_table


@pytest.fixture
def train(spark, odd_dir):
    return read_table(spark, odd_dir, TRAIN)


def bag(df) -> Counter:
    return Counter(map(repr, sorted_rows(df)))


def test_samples_are_nested_subsets_with_exact_sizes(train):
    sample_dfs = exact_samples(train, ["id1"], [1, 50, 9999])
    samples = {size: bag(df) for size, df in sample_dfs.items()}
    assert [samples[size].total() for size in (1, 50)] == [1, 50]
    assert samples[1] <= samples[50] <= samples[9999] == bag(train)


def test_sample_depends_only_on_data_and_seed(train):
    def sample_rows(df, seed):
        return bag(sampling.exact_sample(df, ["id1"], 200, seed))

    shuffled_df = train.orderBy(rand(1)).repartition(5)
    assert (
        sample_rows(train, 42) == sample_rows(shuffled_df, 42) != sample_rows(train, 43)
    )


@pytest.mark.usefixtures("many_slices")
def test_skew_handling_preserves_sampling_ids_and_checkpoints_only_hot_keys(
    train, monkeypatch
):
    expected = bag(Lottery(train, ["id1", "y"]).issue(train))
    assert (
        bag(Lottery(train, ["id1", "y"]).deal(train, 3).drop(sampling.ROW_INDEX))
        == expected
    )
    checkpointed_rows = []

    def checkpoint_spy(df):
        checkpointed_rows.extend(
            df.select("id1").collect() if "f1" in df.columns else []
        )
        return df.checkpoint()

    monkeypatch.setattr(sampling, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(sampling, "checkpoint", checkpoint_spy)
    sampler = Lottery(train, ["id1", "y"])
    with_ids_df = sampler.issue(train)
    assert (
        bag(with_ids_df)
        == bag(sampler.deal(train, 3).drop(sampling.ROW_INDEX))
        == expected
    )
    assert bag(sampler.entries) == bag(with_ids_df.select("id1", "y", SAMPLING_ID))
    assert {row.id1 for row in checkpointed_rows} == {2**40}


@pytest.mark.parametrize("words", [1, key_filter.N_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words):
    df = spark.range(5_000).selectExpr(
        "nullif(id, 0) AS key", "1 AS _word", "2 AS _maybe"
    )
    keys_df = df.filter("coalesce(key, 0) % 10 = 0")
    hit_df, miss_df = key_filter.BloomFilter(keys_df, col("key"), words).split(
        df, col("key")
    )
    assert bag(hit_df) == bag(df if words == 1 else keys_df)
    assert bag(hit_df) + bag(miss_df) == bag(df)


def test_duplicate_rows_are_sampled_individually_under_heavy_skew(spark):
    df = spark.range(45_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS id1", "map('k', 1) AS extra"
    )
    assert Lottery(df, ["id1"]).entries.select(SAMPLING_ID).distinct().count() == 45_000
    sampled_keys = [
        row.id1 for row in sampling.exact_sample(df, ["id1"], 3_000).collect()
    ]
    assert len(sampled_keys) == 3_000
    assert sampled_keys.count(-1) / 3_000 == pytest.approx(1 / 3, abs=0.03)
    assert sum(key > 22_500 for key in sampled_keys) / 3_000 == pytest.approx(
        1 / 3, abs=0.03
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 90, 1: 10}, {0: 72, 1: 8}),
        ({0: 8, 1: 3}, {0: 6, 1: 2}),
        ({0: 4, 1: 2}, {0: 3, 1: 1}),
        ({0: 2, 1: 2}, {0: 2, 1: 1}),
        ({0: 15}, {0: 12}),
        ({}, {}),
    ],
)
def test_training_quotas_use_largest_remainder_method(sizes, quotas):
    assert training_quotas(sizes, 0.2) == quotas


@pytest.mark.parametrize(("negatives", "positives"), [(13, 9), (2, 1), (10, 0)])
def test_fold_sizes_differ_by_at_most_one(spark, negatives, positives):
    df = spark.range(negatives + positives).selectExpr(
        "id", f"int(id < {positives}) AS label"
    )
    ids_df = Lottery(df, ["id", "label"]).entries
    assignments = ids_df.select(
        "label", sampling.stratified_fold(ids_df, col("label"))
    ).collect()
    for labels in ({0}, {1}, {0, 1}):
        folds = [fold for label, fold in assignments if label in labels]
        sizes = [folds.count(fold) for fold in range(1, 6)]
        assert sum(sizes) == len(folds) and max(sizes) - min(sizes) <= 1
