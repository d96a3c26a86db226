"""Test the forward algorithm against brute-force segmentation, and check held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.helpers import assert_rows_equal, stored
from tests.llm.corpus import make_documents_df, edge_case_rows, random_text
from widesift.llm import jobs, language_id
from widesift.llm.language_id import Lattice, Vocabulary

PIECES = [b"a", b"b", b"aa", b"ab", b"ba", b"aab", b"abab"]
WORDS = ["a", "abab", "aabaabab", "bbb"]
OTHER_SYLLABLES = "sch ung ich eit zer ö"


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, random_text(n, 80)) for n in range(20)] + [
        (19, None),
        (None, "unlabelled"),
    ]
    rows += [(n, random_text(n, 80, OTHER_SYLLABLES)) for n in range(20, 30)]
    lang = when(col("doc_id") < 20, "one").when(col("doc_id") >= 20, "two")
    return language_id.fit_languages(
        make_documents_df(spark, rows).withColumn("lang", lang)
    )


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    languages = np.array([0, 1, 0, 1])
    counts = np.array([1, 2, 3, 4])
    likelihoods = []
    expected = np.zeros(probabilities.shape)
    for word, language, count in zip(WORDS, languages, counts):
        paths = list(segmentations(word.encode()))
        likelihoods.append(sum(probabilities[path].prod(axis=0) for path in paths))
        for path in paths:
            posterior = probabilities[path, language].prod() / likelihoods[-1][language]
            np.add.at(expected[:, language], path, count * posterior)
    lattice = Lattice(Vocabulary(PIECES), pa.array(WORDS))
    log_probs = np.log(probabilities)
    np.testing.assert_allclose(lattice.log_likelihoods(log_probs), np.log(likelihoods))
    np.testing.assert_allclose(
        lattice.expected_counts(log_probs, languages, counts), expected.ravel()
    )


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in stored(medium_dir, "documents.parquet")
    }
    predictions = jobs.predicted_languages(spark, medium_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98


def test_edge_case_rows_get_a_language_iff_they_contain_letters(spark, model):
    predictions = language_id.identify_languages(
        make_documents_df(spark, edge_case_rows()), model
    ).collect()
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in edge_case_rows()
    ]
    for row, (_, text) in zip(predictions, edge_case_rows()):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in ("one", "two") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_keeps_complete_rows_in_requested_languages(spark, model):
    rows = [
        (1, random_text(90, 9).upper()),
        (2, random_text(91, 9, OTHER_SYLLABLES)),
        (3, "12 %"),
        (4, None),
    ]
    documents_df = make_documents_df(spark, rows)
    assert_rows_equal(
        language_id.filter_by_language(documents_df, model),
        make_documents_df(spark, rows[:2]),
    )
    filtered_df = language_id.filter_by_language(documents_df, model, languages=["two"])
    assert_rows_equal(filtered_df, make_documents_df(spark, rows[1:2]))


def test_unknown_prior_filters_out_unseen_languages(spark, model):
    known = [
        (1, random_text(90, 9)),
        (2, random_text(91, 9, OTHER_SYLLABLES)),
        (3, f"{random_text(92, 40)} Москва"),
    ]
    # The last text is synthetic gibberish.
    unknown = [
        (4, "Это текст на другом языке"),
        (5, "日本語のテキスト"),
        (6, "xQzjJ fqXy jjqx" * 900),
    ]
    documents_df = make_documents_df(spark, [*known, *unknown])
    assert language_id.filter_by_language(documents_df, model).count() == 6
    filtered_df = language_id.filter_by_language(
        documents_df, model, unknown_prior=0.01
    )
    assert_rows_equal(filtered_df, make_documents_df(spark, known))
    predictions = language_id.identify_languages(
        documents_df, model, unknown_prior=0.01
    ).collect()
    assert all(row.lang_pred in ("one", "two") for row in predictions)
    assert [round(row.score, 3) for row in predictions] == [1, 1, 1, 0, 0, 0]


def test_filter_keeps_short_text_with_one_long_unknown_word(spark, model):
    # The key and the hash are synthetic test data.
    unknown_words = ["QXJZRJTPEYD2FQBC2ZHJ", "fcfchgfcfchgfcfchgfcfchgfcfchgfcfchg"]
    documents_df = make_documents_df(
        spark, enumerate(f"{random_text(93, 6)} {word}" for word in unknown_words)
    )
    assert_rows_equal(
        language_id.filter_by_language(documents_df, model, unknown_prior=0.01),
        documents_df,
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, []).withColumn("lang", lit("one"))
    model = language_id.fit_languages(empty_df)
    assert language_id.identify_languages(empty_df, model).collect() == []
    predictions_df = language_id.identify_languages(
        make_documents_df(spark, [(1, "word")]), model
    )
    assert_rows_equal(predictions_df, [(1, "und", 0.0)])
