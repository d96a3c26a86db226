"""Exact top-k search by inner product, with the three-phase uniform threshold algorithm (TPUT).

Vector dimensions are split into ``lists`` shards, so a score is the sum of one partial score per
shard. Each shard ranks the candidates independently (Cao and Wang, 2004):

1. Each shard returns its top candidates. The k-th best of their exact scores is a safe cutoff.
2. The cutoff is sent to each shard, which reports every candidate whose partial score is at least
   ``cutoff / lists``. A candidate that no shard reports cannot reach the cutoff. Those reported by
   all shards raise the cutoff, and those whose upper bound is below it are pruned.
3. The few scores that are still incomplete are computed from the vectors.

Queries and candidates are cogrouped into bounded-size tiles, and each cutoff is replicated to the
tiles along with its query. Both inputs can be of any size, and neither is collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from widesift.errors import DataError
from widesift.operators.ordering import top_per_group
from widesift.sources.workspace import checkpoint

_ENTRY = pa.schema(dict.fromkeys(["query_id", "vec_id", "score", "unseen"], pa.int64()))
_MAX_SCORES_PER_BATCH = 1 << 20
_EXCLUDED = np.iinfo(np.int64).min

ScoreSelector = Callable[
    [np.ndarray, pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class Tiling:
    """Partitioning settings for a search. They do not affect the result.

    More ``lists`` mean shorter vectors per task but a lower per-shard threshold, and so more
    entries. In phase 1, each shard returns ``depth`` times k candidates; more give a tighter cutoff.
    """

    lists: int = 2
    depth: int = 8
    queries: int = 4096
    candidates: int = 8192


DEFAULT_TILING = Tiling()


def quantise(vector: Column, scale: int = 256) -> Column:
    """Quantise each component x to floor(scale * x); return null if any is null, infinite or NaN."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, tiling: Tiling = DEFAULT_TILING
) -> DataFrame:
    """Return each query's top k candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers. Self-matches by id are
    excluded, ties go to the smaller id, and a query with fewer than k candidates returns them all.
    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    maximum vector. Shorter vectors are zero-padded. Raises ``DataError`` if a score could overflow
    64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = checkpoint(
        _clean_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    # Identical vectors tie, so keep only the first k, plus one in case the query is among them.
    pruned = top_per_group(
        _clean_vectors(candidates), ["vector"], ["vec_id"], k + 1, "copy"
    )
    candidates = checkpoint(pruned.drop("copy"))
    scan_tiles = _make_tile_scanner(queries, candidates, tiling)
    score_pairs = partial(_compute_exact_scores, queries, candidates)

    depth = tiling.depth * k
    top_partials = _best(
        scan_tiles(queries, partial(_select_top_scores, depth)), depth * tiling.lists
    )
    initial_top_k = _best(
        score_pairs(top_partials.select("query_id", "vec_id").distinct()), k
    )
    last_ranked = max_by(struct("score", "vec_id"), "rank")
    cutoffs = initial_top_k.groupBy("query_id").agg(
        last_ranked.score.alias("cutoff"), last_ranked.vec_id.alias("last_id")
    )

    entries = scan_tiles(
        queries.join(cutoffs, "query_id"), partial(_select_by_threshold, tiling.lists)
    )
    n_missing = tiling.lists - F.count("*")
    upper_bounds = checkpoint(
        entries.groupBy("query_id", "vec_id").agg(
            (F.sum("score") + n_missing * F.max("unseen")).alias("score"),
            (n_missing == 0).alias("is_complete"),
        )
    )
    complete = checkpoint(
        _best(upper_bounds.filter("is_complete").drop("is_complete"), k)
    )
    refined_cutoffs = complete.filter(col("rank") == k).select(
        "query_id", col("score").alias("cutoff")
    )
    may_qualify = col("cutoff").isNull() | (col("score") >= col("cutoff"))
    incomplete = (
        upper_bounds.filter(~col("is_complete"))
        .join(refined_cutoffs, "query_id", "left")
        .filter(may_qualify)
    )

    scores = score_pairs(incomplete.select("query_id", "vec_id")).unionByName(
        complete.drop("rank")
    )
    return _best(scores, k).select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_df = typed_df.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _best(scores: DataFrame, k: int) -> DataFrame:
    return top_per_group(scores, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _compute_exact_scores(
    queries: DataFrame, candidates: DataFrame, pairs: DataFrame
) -> DataFrame:
    query_pairs = pairs.join(queries.withColumnRenamed("vector", "query"), "query_id")
    products = zip_with("query", "vector", lambda x, y: coalesce(x * y, lit(0)))
    score = aggregate(products, lit(0).cast("long"), lambda acc, x: acc + x)
    return query_pairs.join(candidates, "vec_id").select(
        "query_id", "vec_id", score.alias("score")
    )


def _make_tile_scanner(
    queries: DataFrame, candidates: DataFrame, tiling: Tiling
) -> Callable[[DataFrame, ScoreSelector], DataFrame]:
    """Build a function that scores all tiles and returns the entries a ``ScoreSelector`` keeps."""
    n_queries, query_width, query_norm = _compute_vector_stats(queries)
    n_candidates, width, norm = _compute_vector_stats(candidates)
    width = min(width, query_width)
    score_bound = norm * query_norm
    if score_bound >= 2**62:
        raise DataError(
            "The vectors' components are too large for 64-bit inner products"
        )
    # Doubles multiply far faster than integers, and are exact up to 2**53.
    dtype = np.float64 if score_bound < 2**52 else np.int64
    shard_width = max(math.ceil(width / tiling.lists), 1)
    n_blocks = {
        "query_id": max(math.ceil(n_queries / tiling.queries), 1),
        "vec_id": max(math.ceil(n_candidates / tiling.candidates), 1),
    }

    def group_by_tile(vectors: DataFrame, id_col: str, other_id_col: str):
        subvector = F.slice("vector", col("part") * shard_width + 1, shard_width)
        return (
            vectors.withColumn("part", explode(sequence(lit(0), lit(tiling.lists - 1))))
            .withColumn("vector", subvector)
            .withColumn(
                f"{id_col}_block",
                pmod(xxhash64(id_col), lit(n_blocks[id_col])).cast("int"),
            )
            .withColumn(
                f"{other_id_col}_block",
                explode(sequence(lit(0), lit(n_blocks[other_id_col] - 1))),
            )
            .groupBy("part", "query_id_block", "vec_id_block")
        )

    def scan_tiles(query_df: DataFrame, selector: ScoreSelector) -> DataFrame:
        def score_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            to_matrix = partial(_to_matrix, shard_width, dtype)
            return pa.Table.from_batches(
                _entries(query_block, candidate_block, to_matrix, selector), _ENTRY
            )

        tiles = group_by_tile(query_df, "query_id", "vec_id").cogroup(
            group_by_tile(candidates, "vec_id", "query_id")
        )
        return tiles.applyInArrow(
            score_tile, ", ".join(f"{name} long" for name in _ENTRY.names)
        )

    return scan_tiles


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    count, width, max_squared_norm = vectors.agg(
        F.count("*"), F.max(size("vector")), F.max(squared_norm)
    ).first()
    return count, width or 0, math.sqrt(max_squared_norm or 0)


def _to_matrix(width: int, number_type: type, rows: pa.Table) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), width), number_type)
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _entries(
    queries: pa.Table,
    candidates: pa.Table,
    to_matrix: Callable,
    selector: ScoreSelector,
) -> Iterator[pa.RecordBatch]:
    if not candidates.num_rows:
        return
    ids = candidates["vec_id"].to_numpy()
    matrix = to_matrix(candidates)
    batch_size = max(_MAX_SCORES_PER_BATCH // len(ids), 1)
    for start in range(0, queries.num_rows, batch_size):
        query_batch = queries.slice(start, batch_size)
        query_ids = query_batch["query_id"].to_numpy()
        scores = (to_matrix(query_batch) @ matrix.T).astype(np.int64)
        scores[query_ids[:, None] == ids] = _EXCLUDED
        rows, columns, unseen_bounds = selector(scores, query_batch, ids)
        selected = [query_ids[rows], ids[columns], scores[rows, columns], unseen_bounds]
        yield pa.record_batch(selected, schema=_ENTRY).filter(selected[2] != _EXCLUDED)


def _select_top_scores(
    depth: int, scores: np.ndarray, _queries: pa.Table, ids: np.ndarray
) -> tuple:
    """Select each query's top partial scores. Their minimum is an upper bound on the rest."""
    depth = min(depth, len(ids))
    columns = np.argpartition(scores, -depth, axis=1)[:, -depth:]
    rows = np.repeat(np.arange(len(scores)), depth)
    return rows, columns.ravel(), scores[rows, columns[rows, 0]]


def _select_by_threshold(
    lists: int, scores: np.ndarray, queries: pa.Table, ids: np.ndarray
) -> tuple:
    """Select partial scores that meet the per-shard threshold, with an upper bound on the rest.

    A candidate with an id above ``last_id`` would lose the tie-break, so it must exceed the cutoff.
    This avoids emitting large numbers of tied scores.
    """
    cutoffs = queries["cutoff"].to_numpy()
    last_ids = queries["last_id"].to_numpy()
    tie_thresholds, strict_thresholds = (
        -(-min_score // lists) for min_score in (cutoffs, cutoffs + 1)
    )
    thresholds = np.where(
        ids > last_ids[:, None], strict_thresholds[:, None], tie_thresholds[:, None]
    )
    rows, columns = np.nonzero(scores >= thresholds)
    return rows, columns, thresholds[rows, columns] - 1
