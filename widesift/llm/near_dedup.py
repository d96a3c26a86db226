"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

Each text is a bag (multiset) of lowercased shingles, weighted by count. Two texts share an edge
when the sum of the minimum counts is at least ``threshold`` times the sum of the maximum counts.
Each connected component is a duplicate cluster. No step materializes a table of candidate pairs:

1. Texts with identical bags collapse into one node, so exact duplicates add no further cost.
2. BagMinHash LSH assigns likely matches to the same bucket. Buckets with the same minimum node are
   merged into one candidate group (``circle``), so a bag is sent to its candidates only once,
   however many bands they share.
3. Groups are partitioned into blocks. A task computes the exact intersections within a block and
   returns a spanning forest. This resolves every small group and connects most of a large cluster.
4. The outliers of a large group (``is_stray``), the nodes outside its largest cluster, are compared
   with all members of the group, one pair of tiles at a time.
5. If there are too many outliers, as when unrelated texts share a passage, the members are first
   rebucketed by their rarest shingles (prefix filtering). This splits up such groups without
   losing any edges.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from widesift.llm.bag_minhash import minhash_signatures
from widesift.llm.banding import band_keys, bands_needed
from widesift.llm.groups import connected_components, with_group_totals
from widesift.llm.row_keys import fetch_texts, apply_dedup_decisions, row_key
from widesift.llm.texts import select_id_and_text, map_texts
from widesift.llm.words import (
    HASH_INCREMENT,
    as_lists,
    segment_value_counts,
    segment_ids,
    shingles,
    split_on_spaces,
)
from widesift.operators.key_filter import BloomFilter
from widesift.sources.workspace import checkpoint

# A block holds about ``SimilarityConfig.block_texts`` bags or this many shingles, whichever is less.
_BLOCK_SHINGLES = 1 << 18
# A bag is replicated once per tile it is compared with, so tiles are larger than blocks.
_TILE_BLOCKS = 4
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and partitioning settings for the similarity search.

    ``miss`` is the probability that a pair exactly at the threshold shares no band; it drops
    quickly for more similar pairs. ``block_texts`` and ``stray_tiles`` (the maximum number of
    outlier tiles compared without rebucketing) affect performance but not recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss: float = 1e-5
    block_texts: int = 128
    stray_tiles: int = 4

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to keep the false negative rate within ``miss``."""
        return bands_needed(self.threshold, self.band_rows, self.miss)


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every input row.

    ``class_id`` is the smallest id in the cluster (nulls last), and that document is kept. A text
    shorter than one shingle matches only texts with the same words, and all texts without words
    form one cluster. Rows with the same id and text are each counted and get the same result.
    """
    return _flag_duplicates(documents, similarity).select(
        "row_key.doc_id", "class_id", col("group_size").alias("class_size"), "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` cluster, preserving all columns."""
    return apply_dedup_decisions(documents, _flag_duplicates(documents, similarity))


def _flag_duplicates(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    nodes = _build_nodes(documents, similarity)
    roots = _cluster_nodes(
        documents, nodes.filter(col("number") == col("node")), similarity
    )
    with_roots = nodes.select("row_key", "node").join(
        roots.hint("merge"), "node", "left"
    )
    members = checkpoint(
        with_roots.select("row_key", coalesce("other", "node").alias("root"))
    )
    clusters = with_group_totals(
        members, ["root"], "row_key", group_size=count("*"), first=F.min("row_key")
    )
    return clusters.withColumns(
        {"class_id": col("first.doc_id"), "kept": col("row_key") == col("first")}
    )


def _build_nodes(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute signatures and row numbers. ``node`` is the minimum number among identical bags."""
    signatures = map_texts(
        select_id_and_text(documents, row_key().alias("row_key")).drop("doc_id"),
        partial(_compute_signatures, similarity, similarity.bands),
        "load double, digest binary, buckets array<long>",
    )
    # Checkpoint the row numbers before use, so recomputation after executor loss cannot change them.
    numbered = checkpoint(
        signatures.withColumn("number", monotonically_increasing_id())
    )
    return checkpoint(
        with_group_totals(numbered, ["digest"], "number", node=F.min("number"))
    )


def _cluster_nodes(
    documents: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, other)`` rows mapping each non-root node to its cluster's minimum node."""
    groups = _build_candidate_groups(
        nodes.select("node", "load", explode("buckets").alias("bucket"))
    )
    candidate_ids = groups.select("node").distinct()
    candidates = checkpoint(
        nodes.select("node", "load", "row_key").join(candidate_ids, "node")
    )
    texts = fetch_texts(documents, candidates).select(
        "node", "load", make_valid_utf8("text").alias("text")
    )
    bags = checkpoint(
        map_texts(texts, partial(_expand_shingles, similarity), "bag array<long>")
    )
    compare = partial(_compare_blocks, similarity.threshold)

    roots = connected_components(compare(bags, _assign_initial_blocks(groups)))
    large_groups = groups.filter(col("total_load") > 1)
    if (
        not large_groups.count()
        or not (unresolved := _find_unresolved_groups(large_groups, roots)).count()
    ):
        return roots

    bags, _ = BloomFilter(unresolved, col("node")).split(bags, col("node"))
    needs_rebucket = col("stray_tiles") > similarity.stray_tiles
    if unresolved.filter(needs_rebucket).count():
        bags_to_rebucket = bags.join(
            unresolved.filter(needs_rebucket), "node", "left_semi"
        )
        regrouped = _build_candidate_groups(
            _prefix_filter_buckets(bags_to_rebucket, similarity.threshold)
        )
        roots = connected_components(
            roots.unionByName(compare(bags, _assign_initial_blocks(regrouped)))
        )
        still_large = regrouped.filter(col("total_load") > 1)
        unresolved = unresolved.filter(~needs_rebucket).unionByName(
            _find_unresolved_groups(still_large, roots)
        )
    return connected_components(
        roots.unionByName(compare(bags, _tile_pairs(unresolved)))
    )


def _build_candidate_groups(members: DataFrame) -> DataFrame:
    """Merge non-singleton buckets with the same minimum node, which becomes the group id."""
    buckets = with_group_totals(
        members, ["bucket"], "node", circle=F.min("node"), n=count("*")
    )
    groups = buckets.filter(col("n") > 1).select("circle", "node", "load").distinct()
    return checkpoint(
        with_group_totals(
            checkpoint(groups), ["circle"], "node", total_load=F.sum("load")
        )
    )


def _prefix_filter_buckets(bags: DataFrame, threshold: float) -> DataFrame:
    """Bucket each bag by every shingle that could be the rarest one it shares with a match.

    Matching bags share at least a ``threshold`` fraction of either bag, so in rarest-first order
    that fraction must remain from this shingle onward. Shingles unique to one bag sort first and
    need no bucket.
    """
    exploded = bags.withColumn("size", size("bag")).withColumn(
        "shingle", explode("bag")
    )
    doc_freqs = with_group_totals(
        exploded.drop("bag"), ["shingle"], "node", holders=count("*")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    suffix_length = row_number().over(frequency_window)
    ranked = doc_freqs.filter(col("holders") > 1).withColumn("left", suffix_length)
    in_prefix = col("left") / col("size") >= threshold
    return checkpoint(
        ranked.filter(in_prefix).selectExpr("node", "load", "shingle AS bucket")
    )


def _assign_initial_blocks(groups: DataFrame) -> DataFrame:
    """Assign each small group to one block. Hash-partition large groups twice so blocks overlap."""
    n_blocks = ceil("total_load")
    block_keys = [array(lit(salt), _hash_to_block(n_blocks, salt)) for salt in (0, 1)]
    blocks = when(n_blocks > 1, array(*block_keys)).otherwise(array(block_keys[0]))
    return groups.select("circle", "node", explode(blocks).alias("block"))


def _find_unresolved_groups(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep groups with outliers, flag the outliers, and count outlier and main-cluster tiles."""
    with_roots = groups.join(roots, "node", "left").withColumn(
        "root", coalesce("other", "node")
    )
    members = checkpoint(
        with_roots.select("circle", "node", "load", "total_load", "root")
    )
    loads = checkpoint(
        with_group_totals(members, ["circle", "root"], "node", share=F.sum("load"))
    )
    with_main_cluster = with_group_totals(
        loads, ["circle"], "node", main=F.max(struct("share", "root"))
    )
    with_tile_counts = with_main_cluster.select(
        "circle",
        "node",
        (col("root") != col("main.root")).alias("is_stray"),
        ceil((col("total_load") - col("main.share")) / _TILE_BLOCKS).alias(
            "stray_tiles"
        ),
        ceil(col("main.share") / _TILE_BLOCKS).alias("main_tiles"),
    )
    return checkpoint(with_tile_counts.filter(col("stray_tiles") > 0))


def _tile_pairs(unresolved: DataFrame) -> DataFrame:
    """Create one block for each pairing of an outlier tile with any tile in the same group."""
    is_outlier, outlier_tiles, main_tiles = map(
        col, ["is_stray", "stray_tiles", "main_tiles"]
    )
    tile_id = when(is_outlier, _hash_to_block(outlier_tiles, 0)).otherwise(
        outlier_tiles + _hash_to_block(main_tiles, 0)
    )
    target_tiles = sequence(
        lit(0), outlier_tiles + when(is_outlier, main_tiles).otherwise(0) - 1
    )
    paired = unresolved.withColumn("own", tile_id).withColumn(
        "partner", explode(target_tiles)
    )
    return paired.select(
        "circle", "node", sort_array(array("own", "partner")).alias("block")
    )


def _hash_to_block(n_blocks: Column, salt: int) -> Column:
    return pmod(xxhash64(lit(salt), "node"), n_blocks)


def _compare_blocks(threshold: float, bags: DataFrame, members: DataFrame) -> DataFrame:
    def find_block_edges(block: pa.Table) -> pa.Table:
        return _spanning_links(block.sort_by("node"), threshold)

    blocks = bags.join(members.hint("merge"), "node").select(
        "circle", "block", "node", "bag"
    )
    return blocks.groupBy("circle", "block").applyInArrow(
        find_block_edges, "node long, other long"
    )


def _spanning_links(block: pa.Table, threshold: float) -> pa.Table:
    """Link each non-root node in a block to the first node of its connected component."""
    bags = block["bag"].combine_chunks()
    nodes = block["node"].to_numpy()
    sizes = bags.value_lengths().to_numpy()
    intersections = _intersection_sizes(bags.flatten().to_numpy(), sizes)
    is_similar = (
        intersections / (np.add.outer(sizes, sizes) - intersections) >= threshold
    )
    roots = np.arange(len(nodes))
    while (
        (min_roots := np.where(is_similar, roots, len(nodes)).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "other": nodes[roots][is_non_root]})


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes as the incidence matrix times its transpose."""
    order = np.argsort(elements)
    is_repeat = np.diff(elements[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order][equals_prev | equals_next]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    chunk_width = max(_MATRIX_CELLS // len(sizes), 1)
    for chunk_start in range(0, columns.max(initial=-1) + 1, chunk_width):
        start, end = np.searchsorted(columns, [chunk_start, chunk_start + chunk_width])
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - chunk_start + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - chunk_start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections


def _shingles(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    return shingles(
        split_on_spaces(pc.utf8_lower(rows["text"])), similarity.shingle_words
    )


def _multiset_to_set(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Give each occurrence of an element a distinct hash, so bags can be intersected as sets."""
    bounds = np.append(0, np.cumsum(weights))
    element_indices = segment_ids(bounds)
    occurrence = (np.arange(bounds[-1]) - bounds[element_indices]).astype(np.uint64)
    return (elements[element_indices] + occurrence * HASH_INCREMENT).view(np.int64)


def _compute_signatures(
    similarity: SimilarityConfig, bands: int, rows: pa.RecordBatch
) -> dict:
    hashes, bounds = _shingles(rows, similarity)
    elements, weights, element_bounds = segment_value_counts(hashes, bounds)
    signatures = minhash_signatures(
        elements, weights, element_bounds, bands * similarity.band_rows
    )
    keys = band_keys(signatures, similarity.band_rows)
    bags = np.split(np.repeat(elements, weights), bounds[1:-1])
    # Load is the fraction of a block a bag uses. Loads are multiples of 2**-18, so sums are exact.
    min_shingles = _BLOCK_SHINGLES // similarity.block_texts
    return {
        "load": np.maximum(np.diff(bounds), min_shingles) / _BLOCK_SHINGLES,
        "digest": list(map(xxhash.xxh3_128_digest, bags)),
        "buckets": as_lists(keys.ravel(), np.arange(len(keys) + 1) * bands),
    }


def _expand_shingles(similarity: SimilarityConfig, rows: pa.RecordBatch) -> dict:
    hashes, bounds = _shingles(rows, similarity)
    elements, weights, _ = segment_value_counts(hashes, bounds)
    return {"bag": as_lists(_multiset_to_set(elements, weights), bounds)}
