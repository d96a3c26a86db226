"""Scalability regression tests for text operators: shuffles, skew, batch size and caching."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from widesift.llm import language_id, licenses, packing, pii, quality, sentence_pieces
from widesift.llm.groups import with_group_totals
from widesift.llm.skip_chain import Weights
from widesift.llm.texts import slice_batches
from widesift.llm.words import WordCache
from widesift.sources.tables import read_table

EMPTY_LANGUAGE_MODEL = language_id.LanguageModel([], [], np.zeros(0), np.zeros((0, 0)))
ZERO_WEIGHTS = Weights.over(np.zeros(50), 5)
EXPECTED_SHUFFLES = {
    "licenses": (licenses.scan_licenses, 0),
    "encoding": (sentence_pieces.encode_texts, 0),
    "features": (quality.text_features, 0),
    "languages": (
        lambda df: language_id.filter_by_language(df, EMPTY_LANGUAGE_MODEL, 0, ["en"]),
        0,
    ),
    "redaction": (lambda df: pii.redact_pii(df, ZERO_WEIGHTS, "n_chars"), 0),
    "packing": (packing.pack_examples, 1),
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_one_python_pass_and_expected_shuffle_count(
    spark, small_dir, capsys, name
):
    operator, expected_shuffles = EXPECTED_SHUFFLES[name]
    operator(read_table(spark, small_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == expected_shuffles
    assert plan.count("MapInArrow") + plan.count("EvalPython") == 1


@pytest.mark.usefixtures("many_slices")
def test_skewed_key_is_spread_across_partitions(spark):
    df = spark.range(30_000).withColumn("key", expr("IF(id % 3 = 0, -1, id)"))
    totals_df = with_group_totals(df, ["key"], "id", size=count("*"), last=F.max("id"))
    result = totals_df.withColumn("task", spark_partition_id()).toPandas()
    hot_key_rows = result[result.key == -1]
    assert len(result) == 30_000 and set(
        zip(hot_key_rows["size"], hot_key_rows["last"])
    ) == {(10_000, 29_997)}
    assert hot_key_rows.task.value_counts().max() < len(hot_key_rows) / 3


def test_slice_batches_bounds_size_without_splitting_texts():
    texts = ["abcd"] * 7 + ["", "long" * 50, "", "ab"]
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())}) for chunk in (texts, [])
    ]
    slices = [batch["text"].to_pylist() for batch in slice_batches(batches, limit=10)]
    assert sum(slices, []) == texts
    assert all(sum(map(len, chunk[:-1])) < 10 for chunk in slices)


def test_full_word_cache_retains_early_entries_and_returns_correct_values():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(str.encode, words), limit=8
    )
    for batch_id in range(6):
        words = ["common", "long" * 20, *(f"{batch_id}.{n}" for n in range(5))]
        assert cache(pa.array(words)).to_pylist() == [word.encode() for word in words]
    assert cache(pa.array(["3.0"])).to_pylist() == [b"3.0"]
    assert [cache_misses.count(word) for word in ("common", "3.0", "long" * 20)] == [
        1,
        2,
        6,
    ]
