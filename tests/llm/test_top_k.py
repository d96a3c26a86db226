"""Test threshold-based top-k search against SQL and brute-force references."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_matches_sql, assert_rows_equal
from widesift.errors import DataError
from widesift.llm import jobs, jobs_sql
from widesift.llm.top_k import Tiling, quantise, top_inner_products
from widesift.sources.tables import create_local_df


def make_embeddings_df(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, vector array<long>")
    return df.withColumns(
        dict.fromkeys(["score", "rank", "query_id", "part"], lit("extra"))
    )


def brute_force_top_k(rows, k):
    valid_rows = [row for row in rows if None not in row and None not in row[1]]
    vectors = dict(sorted(valid_rows))
    for query_id, query in vectors.items():
        scores = {
            n: sum(x * y for x, y in zip(query, v))
            for n, v in vectors.items()
            if n != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.nearest_vectors(spark, medium_dir), jobs_sql.NEAREST_VECTORS, medium_dir
    )


@pytest.mark.parametrize(
    "tiling", [Tiling(), Tiling(lists=3, depth=1, queries=60, candidates=40)]
)
def test_handles_ties_duplicates_negative_scores_and_edge_case_rows(spark, tiling):
    rng = random.Random(0)
    vectors = [[rng.randint(-3, 3) for _ in range(7)] for _ in range(120)]
    vectors += [[3] * 7] * 60 + [[0] * 7, [], [9], [-9] * 9, None, [1, None, 1]]
    rng.shuffle(vectors)
    rows = [
        *enumerate(vectors, -20),
        (None, [5] * 7),
        (500, [1] * 7),
        (500, [1] * 7),
        (500, [2] * 7),
    ]
    df = make_embeddings_df(spark, rows)
    assert_rows_equal(
        top_inner_products(df, df, 5, tiling), list(brute_force_top_k(rows, 5))
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [2**29 + 1, 1]), (2, [-(2**29) - 1, 2]), (3, [-1, -1])]]
)
def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(
    spark, rows
):
    df = make_embeddings_df(spark, rows)
    assert_rows_equal(top_inner_products(df, df, 5), list(brute_force_top_k(rows, 5)))


def test_raises_when_scores_could_overflow(spark):
    df = make_embeddings_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(DataError, match="too large"):
        top_inner_products(df, df, 1)


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.999],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        ([],),
    ]
    actual = (
        create_local_df(spark, rows, "x array<float>")
        .select(quantise(col("x")))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1, 255], None, None, None, None, []]
