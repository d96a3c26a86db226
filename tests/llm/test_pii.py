"""Test PII patterns against reference regexes, inference by enumeration, and held-out accuracy."""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_document_rows,
)
from widesift.llm import jobs, pii
from widesift.llm.pii_examples import make_example
from widesift.llm.pii_patterns import PII_TYPES, pattern_spans
from widesift.llm.skip_chain import Beliefs, Graph, Weights

# All names, addresses, numbers and secrets in this module are synthetic test data.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    spans = []
    for pii_type, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in match[0] if char.isdigit()][::-1]
            luhn_valid = (
                sum(sum(map(int, str(d * (1 + i % 2)))) for i, d in enumerate(digits))
                % 10
                == 0
            )
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (pii_type == "card" and 12 <= len(digits) <= 19 and luhn_valid)
                or (pii_type == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0])))


def detect_entities(model, text):
    [(_, spans)] = pii.label_texts(model, pa.array([text]))
    return [(pii_type, text[start:end]) for pii_type, start, end, _ in spans]


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return pii.fit_pii_model(
        make_documents_df(spark, [*read_document_rows(small_dir), *edge_case_rows()])
    )


def test_optimized_patterns_match_reference_regexes():
    rng, seen_types = random.Random(0), set()
    for fragments in (
        "a b @ . - _ é 1 @c.d",
        "0 1 25 255 256 007 . . . x",
        "+ 0 4 12 345 ( ) - . _ _ 6789",
    ):
        for _ in range(4000):
            text = "".join(rng.choices(fragments.split(), k=24)).replace("_", " ", 3)
            assert pattern_spans(text) == reference_spans(text)
            seen_types.update(pii_type for pii_type, _, _ in reference_spans(text))
    assert seen_types == set(PII_TYPES)


def test_long_character_runs_are_scanned_in_linear_time():
    assert pattern_spans("a" * 10**6 + " @ " + "1" * 10**6) == []
    assert pattern_spans("0" * 9000 + "1.2.3.4") == [("ip", 0, 9007)]


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([[], []], 1e-5), ([[0, 1], [4, 5]], 0.02)]
)
def test_marginals_are_exact_on_chain_and_approximate_with_loops(skips, tolerance):
    weights = Weights.over(
        np.random.default_rng(0).normal(0, 0.7, 36).astype(np.float32), 3
    )
    weights.skip[:] = weights.skip + weights.skip.T
    exact = np.zeros((3, 6))
    for labels in map(np.array, product(range(3), repeat=6)):
        score = weights.unary[range(6), labels].sum()
        score += weights.chain[[0, *labels], [*labels, 0]].sum()
        skip_score = weights.skip[labels[skips[0]], labels[skips[1]]].sum()
        exact[labels, range(6)] += np.exp(score + skip_score)
    graph = Graph([np.arange(6)], np.array([0, 6]), np.array(skips, int))
    np.testing.assert_allclose(
        Beliefs(graph, weights).marginals, exact / exact.sum(0), atol=tolerance
    )


def test_skip_edges_propagate_labels_to_distant_mentions(model):
    suffix = f"{random_text(1, 3000)} then Okafor left Lisbon and OKAFOR came back to Lisbon again"
    text = f"the note by Dr. Okafor said {suffix}"
    assert detect_entities(model, text) == [
        ("name", "Okafor"),
        ("name", "Okafor"),
        ("name", "OKAFOR"),
    ]
    assert detect_entities(model._replace(skip=0 * model.skip), text) == [
        ("name", "Okafor")
    ]
    assert detect_entities(model, suffix) == []


def test_detects_names_from_emails_and_secrets_and_phones_from_context(model):
    text = (
        'ask mei.tanaka@example.com or set token = "9f8e7d6c5b4a3928" as of 2024-03-01, since '
        "then Tanaka put 9f8e7d6c5b4a3928 in commit 0a1b2c3d4e5f6a7b, phone: 555-010-1234 now"
    )
    assert detect_entities(model, text) == [
        ("email", "mei.tanaka@example.com"),
        ("secret", "9f8e7d6c5b4a3928"),
        ("name", "Tanaka"),
        ("secret", "9f8e7d6c5b4a3928"),
        ("telephone", "555-010-1234"),
    ]


def test_keys_and_numbers_missed_by_patterns_are_detected_by_token_shape(model):
    api_key = "ghp_" + "made0up" * 3
    text = f"so {api_key} is by +1 (212) 555-0199 4111111111111111 and not 4111111111111112 at all"
    assert detect_entities(model, text) == [
        ("secret", api_key),
        ("telephone", "+1 (212) 555-0199"),
        ("secret", "4111111111111111"),
    ]


def test_detects_held_out_entities_regardless_of_batch_order(model):
    rng = random.Random("held out")
    texts, true_spans = zip(
        *(make_example(rng, random_text(n, 200)) for n in range(150))
    )
    predicted_spans = [spans for _, spans in pii.label_texts(model, pa.array(texts))]
    actual = {
        (n, *span[:3])
        for n, spans in enumerate(predicted_spans)
        for span in spans
        if not span[3]
    }
    expected = {(n, *span) for n, spans in enumerate(true_spans) for span in spans}
    assert len(actual & expected) >= 0.85 * max(len(actual), len(expected))
    assert [
        spans for _, spans in pii.label_texts(model, pa.array(texts[::-1]))
    ] == predicted_spans[::-1]


def test_job_reports_all_pattern_spans_and_none_for_clean_documents(spark, medium_dir):
    texts = dict(read_document_rows(medium_dir))
    rows = jobs.personal_data(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES
        )
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans or "token" in texts[row.doc_id].lower())


def test_redaction_changes_only_pii_spans_in_edge_case_rows(spark, model):
    prefix = f"🧿 {random_text(2, 40_000)} "
    pii_row = (
        None,
        f"{prefix}to a@10.0.0.1 or 4111 1111 1111 1111 by Mrs. Adeyemi today",
    )
    redacted_row = (None, f"{prefix}to <EMAIL> or <CARD> by Mrs. <NAME> today")
    input_df, expected_df = (
        make_documents_df(spark, [*edge_case_rows(), row, row])
        .withColumn("n", length("text"))
        .coalesce(1)
        for row in (pii_row, redacted_row)
    )
    assert_rows_equal(pii.redact_pii(input_df, model, length_column="n"), expected_df)
    results = pii.find_pii(input_df, model).collect()
    pii_types = [[span.kind for span in row.spans] for row in results]
    assert (
        pii_types
        == [[]] * len(edge_case_rows()) + [["email", "ip", "card", "name"]] * 2
    )
    assert results[-1].spans[0].start == len(prefix) + 3


def test_fit_on_empty_table_returns_usable_model(spark):
    empty_df = make_documents_df(spark, [])
    model = pii.fit_pii_model(empty_df, pii.TrainingConfig(shards=1, passages=300))
    assert (
        pii.find_pii(empty_df, model).collect()
        == pii.redact_pii(empty_df, model).collect()
        == []
    )
    assert detect_entities(model, "we met Mr. Adeyemi there") == [("name", "Adeyemi")]
