"""Test exact deduplication against SQL and Python references, including fingerprint collisions."""

from collections import defaultdict

import pytest

from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import make_documents_df, id_sort_key, edge_case_rows, random_text
from widesift.llm import exact_dedup, jobs, jobs_sql

LONG_TEXT = random_text(1, 60_000)
ROWS = [
    *edge_case_rows(),
    *enumerate(
        ["ab c", "a bc", "abc", "a\tb\r\nc", "a bc", "cba", "abc\x00", "é é", "éé  "]
    ),
    (20, LONG_TEXT.replace(" ", "\n ")),
    (20, LONG_TEXT.replace(" ", "\n ")),
    (21, LONG_TEXT[:-1] + "!"),
    (None, "cba"),
    *((100 + n, f"{LONG_TEXT[:90]}{n % 25:02}{LONG_TEXT[:50]}") for n in range(40)),
]


def brute_force_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        dedup_key = "".join(c for c in text or "" if c not in " \t\n\v\f\r")
        groups[dedup_key].append((doc_id, text or ""))
    for group in groups.values():
        canonical = min(group, key=lambda row: (-len(row[1]), id_sort_key(row[0])))
        yield from (
            (row[0], canonical[0], len(group), row == canonical) for row in group
        )


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = jobs.exact_duplicate_groups(spark, medium_dir)
    assert_matches_sql(result_df, jobs_sql.EXACT_DUPLICATE_GROUPS, medium_dir)


@pytest.mark.parametrize("settings", [{}, {"chunk_bytes": 64, "primes": (3,)}])
def test_groups_edge_case_rows_correctly_despite_fingerprint_collisions(
    spark, settings
):
    result_df = exact_dedup.exact_duplicates(make_documents_df(spark, ROWS), **settings)
    assert_rows_equal(result_df, list(brute_force_exact_duplicates(ROWS)))


def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark):
    text = "größer " + random_text(5, 200)
    text_bytes = text.replace(" ", "").encode()
    residues = [
        sum(byte * pow(exact_dedup.BASE, i, prime) for i, byte in enumerate(text_bytes))
        % prime
        for prime in exact_dedup.PRIMES
    ]
    for chunk_bytes in (3, 100, 1 << 16):
        result_df = exact_dedup.compute_fingerprints(
            make_documents_df(spark, [(1, text)]), chunk_bytes=chunk_bytes
        )
        assert [row.fingerprint for row in result_df.collect()] == [
            [len(text_bytes), *residues]
        ]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    documents_df = make_documents_df(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    deduped_rows = [(row.doc_id, row.text) for row in deduped_df.collect()]
    assert {size for _, _, size, _ in brute_force_exact_duplicates(deduped_rows)} == {1}
    assert len(deduped_rows) == round(
        sum(1 / size for _, _, size, _ in brute_force_exact_duplicates(ROWS))
    )
    assert {row[0] for row in deduped_rows} == {
        keep_id for _, keep_id, _, _ in brute_force_exact_duplicates(ROWS)
    }


def test_empty_input_returns_no_duplicates(spark):
    assert exact_dedup.exact_duplicates(make_documents_df(spark, [])).collect() == []
