"""Test license scanning against brute-force matching of every template on every span."""

import math
import random
import re

import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_document_rows,
)
from widesift.errors import DataError
from widesift.llm import jobs, licenses
from widesift.llm.license_templates import PASSAGES, TEMPLATES

DATASET_NOTICES = {
    "All rights reserved": "All-Rights-Reserved",
    "under the MIT License": "MIT",
    "under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "under the Apache License, Version 2.0": "Apache-2.0",
    "under the GNU General Public License, version 3": "GPL-3.0",
}


def trigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(text, template):
    text_ngrams = trigrams(text)
    template_ngrams = trigrams(template)
    spans = (
        text_ngrams[start : start + int(1.25 * len(template_ngrams))]
        for start in range(len(text_ngrams))
    )
    return max(len(set(span) & set(template_ngrams)) for span in spans) / len(
        set(template_ngrams)
    )


@pytest.fixture(scope="module")
def index():
    return licenses.LicenseIndex(licenses.MatchConfig(), TEMPLATES)


def test_distinguishes_similar_templates(index):
    texts = [
        f"{random_text(n, n)} {text.upper()}\n{random_text(n, 9)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    actual = [
        [(name, score) for name, _, _, score in matches]
        for matches in index.scan(pa.array(texts))
    ]
    assert actual == [[(name, 1.0)] for name, _ in TEMPLATES]


@pytest.mark.parametrize("name", ["MIT", "BSD-3-Clause", "ISC", "Unlicense"])
def test_edited_notices_match_iff_containment_meets_threshold(name):
    rng, texts = random.Random(0), []
    for n in range(150):
        words = PASSAGES[name].split()
        for _ in range(rng.randint(0, 1 + len(words) // 8)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["inserted"] * rng.randint(
                0, 6
            )
        texts.append(f"{random_text(n, n)} {' '.join(words)} {random_text(-n, n % 7)}")
    single_template_index = licenses.LicenseIndex(
        licenses.MatchConfig(), [(name, PASSAGES[name])]
    )
    actual = single_template_index.scan(pa.array(texts))
    scores = [best_containment(text, PASSAGES[name]) for text in texts]
    assert 20 < sum(score >= 0.8 for score in scores) < 145
    assert [[match[3] for match in matches] for matches in actual] == [
        [s] * (s >= 0.8) for s in scores
    ]


def test_each_scale_has_enough_bands_for_its_minimum_similarity(index):
    for scale in index.scales:
        assert scale.bands * math.log1p(-(scale.least_similarity**2)) <= math.log(1e-6)


def test_job_finds_dataset_notices_without_false_positives(spark, medium_dir):
    expected = [
        (doc_id, DATASET_NOTICES[match[0]], *match.span(), 1.0)
        for doc_id, text in read_document_rows(medium_dir)
        for match in re.finditer("|".join(DATASET_NOTICES), text)
    ]
    assert len(expected) > 20
    assert_rows_equal(jobs.license_notices(spark, medium_dir), expected)


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    prefix = f"İ🧿 {random_text(1, 60_000)} "
    short_row = (None, "“All  rights—reserved”")
    rows = [
        *edge_case_rows(),
        (1, f"{prefix}under the MIT license"),
        short_row,
        short_row,
        (2, "all rights"),
    ]
    expected = [
        (1, "MIT", len(prefix), len(prefix) + 21, 1.0),
        *[(None, "All-Rights-Reserved", 1, 21, 1.0)] * 2,
    ]
    assert_rows_equal(
        licenses.scan_licenses(make_documents_df(spark, rows).coalesce(1)), expected
    )


def test_handles_empty_input_and_rejects_short_template(spark):
    assert licenses.scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(DataError, match="3 words"):
        licenses.scan_licenses(make_documents_df(spark, []), [("MIT", "MIT License")])
