"""Test BagMinHash against weighted Jaccard similarity, and clusters against an all-pairs search."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    id_sort_key,
    edge_case_rows,
    random_text,
    read_document_rows,
)
from widesift.llm import jobs, near_dedup
from widesift.llm.bag_minhash import minhash_signatures
from widesift.llm.banding import bands_needed
from widesift.llm.groups import connected_components
from widesift.llm.words import mix_hash
from widesift.sources.tables import create_local_df


def compute_signatures(bags, signature_size):
    elements = mix_hash(
        np.array([element for bag in bags for element in bag], np.uint64)
    )
    weights = np.array([weight for bag in bags for weight in bag.values()], np.int64)
    return minhash_signatures(
        elements, weights, np.cumsum([0, *map(len, bags)]), signature_size
    )


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_near_duplicates(rows):
    words = [(text or "").lower().split() for _, text in rows]
    bags = [
        Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) for w in words
    ]
    sizes, cluster_ids = [bag.total() for bag in bags], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (
            0.7 < sizes[i] / sizes[j] < 1.3
            and weighted_jaccard(bags[i], bags[j]) >= 0.8
        ):
            cluster_ids = [
                cluster_ids[i] if c == cluster_ids[j] else c for c in cluster_ids
            ]
    for row, cluster_id in zip(rows, cluster_ids):
        members = [other for other, c in zip(rows, cluster_ids) if c == cluster_id]
        canonical = min(members, key=lambda member: id_sort_key(member[0]))
        yield row[0], canonical[0], len(members), row == canonical


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Build near-duplicates around the threshold, sliding windows, and texts sharing a prefix."""
    base = random_text(10, 120)
    prefix = random_text(11, 80)
    words = random_text(12, 400).split()
    texts = [apply_random_edits(base, seed, 1 + seed % 4) for seed in range(70)]
    texts += [f"{prefix} {random_text(100 + n // 2, 25)} end{n}" for n in range(40)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        "spam " * 84,
        "SPAM\n" * 104,
        "spam " * 130,
        base.upper(),
        base,
        "few words",
        "Few  words",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({1: 1}, {1: 10}),
        ({1: 3, 2: 20, 3: 1}, {1: 7, 2: 13, 4: 5}),
        ({1: 900_000_000, 2: 5}, {1: 700_000_001}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    left_signature, right_signature = compute_signatures([left, right], 20_000)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        weighted_jaccard(Counter(left), Counter(right)), abs=0.012
    )


def test_signatures_are_independent_of_batching():
    bags = [{n: 1 + n % 7 for n in range(k, 3 * k)} for k in range(60)]
    assert (
        compute_signatures(bags, 64)
        == np.vstack([compute_signatures([bag], 64) for bag in bags])
    ).all()


def test_band_count_is_minimal_for_target_false_negative_rate():
    n_bands = bands_needed(0.8, 5, 1e-5)
    assert (1 - 0.8**5) ** n_bands <= 1e-5 < (1 - 0.8**5) ** (n_bands - 1)


def test_job_matches_brute_force_clusters(spark, small_dir):
    expected = list(brute_force_near_duplicates(read_document_rows(small_dir)))
    assert sum(not is_canonical for *_, is_canonical in expected) > 10
    assert_rows_equal(jobs.near_duplicate_classes(spark, small_dir), expected)


def test_splitting_skewed_buckets_into_small_blocks_preserves_clusters(spark):
    rows = make_near_duplicate_rows()
    config = near_dedup.SimilarityConfig(block_texts=4, stray_tiles=1)
    assert_rows_equal(
        near_dedup.near_duplicates(make_documents_df(spark, rows), config),
        list(brute_force_near_duplicates(rows)),
    )


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = random_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (4, apply_random_edits(text, 0, 1)),
        (None, text),
        (5, None),
        (6, " "),
        (7, "a"),
    ]
    documents_df = make_documents_df(spark, rows)
    assert_rows_equal(
        near_dedup.drop_near_duplicates(documents_df),
        make_documents_df(spark, [rows[0], rows[4], rows[6]]),
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_dedup.near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_of_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(1_000, 6_000), 5_000)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, other long")
    )
    expected = [(n, 1_000) for n in range(1_001, 6_000)] + [
        (n, 100) for n in (*range(101, 400), 999)
    ]
    assert_rows_equal(components_df, expected)
