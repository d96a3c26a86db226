"""Test that packing emits each token exactly once, within all three limits, with little padding."""

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edge_case_rows,
    random_text,
    read_document_rows,
)
from widesift.llm import jobs, packing
from widesift.llm.packing import SequenceLimits
from widesift.llm.texts import read_tokenizer
from widesift.llm.word_tokens import ID_TYPE, TOKENIZER_FILE, WordTokenizer


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_tokenizer(None, TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check_sequence_totals(pieces):
    """Assert contiguous offsets; return the token, segment and loss-token counts per sequence."""
    totals = defaultdict(lambda: np.zeros(3, int))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == totals[piece.sequence_id][0]
        totals[piece.sequence_id] += (piece.length, 1, piece.loss_tokens)
    return np.array(list(totals.values()))


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_lookup_matches_full_text_tokenization(file):
    rng = random.Random(0)
    tokenizer_json = read_tokenizer(None, file)
    parts = [*"aZs'.,;!? \t\n\x0b\x1c\x85 ́İΣß1=", "<|endoftext|>", "'re", "Word"]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(parts, k=25)) for _ in range(2000)
    ]
    expected = Tokenizer.from_buffer(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = WordTokenizer(tokenizer_json).encode(pa.array(texts))
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == [
        e.ids for e in expected
    ]


def test_job_packs_every_token_once_with_little_padding(spark, small_dir, ids_of):
    pieces = jobs.packed_pieces(spark, small_dir).collect()
    ids_by_doc = {
        doc_id: ids_of(text) for doc_id, text in read_document_rows(small_dir)
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], ID_TYPE)
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    seq_lengths = check_sequence_totals(pieces)[:, 0]
    assert (
        seq_lengths.max() <= 2048 and len(seq_lengths) <= seq_lengths.sum() / 2048 + 2
    )


def test_each_sequence_limit_is_reached_but_not_exceeded(spark, ids_of):
    # Synthetic instructions: very short examples, long prompts with short answers, and vice versa.
    word_counts = [(1, 1)] * 150 + [(25, 2)] * 40 + [(2, 14)] * 40 + [(70, 90)]
    rows = [
        (n, f"{random_text(n, n_prompt)}\n{random_text(-n, n_answer)}")
        for n, (n_prompt, n_answer) in enumerate(word_counts)
    ]
    limits = SequenceLimits(tokens=96, segments=5, loss_tokens=48)
    pieces = packing.pack_examples(
        make_documents_df(spark, rows), limits, jobs.first_line_length()
    )
    pieces = pieces.collect()
    assert tuple(check_sequence_totals(pieces).max(axis=0)) == astuple(limits)
    n_answer_tokens = sum(len(ids_of(text.split("\n")[1])) for _, text in rows)
    assert sum(piece.loss_tokens for piece in pieces) == n_answer_tokens


def test_dot_product_heuristic_pairs_complementary_pieces():
    lengths = np.full(6, 50)
    loss_tokens = np.array([0, 0, 0, 45, 45, 45])
    bins, offsets = packing.fill_bins(lengths, loss_tokens, SequenceLimits(100, 8, 50))
    assert (bins.tolist(), offsets.tolist()) == (
        [0, 1, 2, 0, 1, 2],
        [50, 50, 50, 0, 0, 0],
    )


def test_edge_case_rows_round_trip_through_padded_sequences(spark, ids_of):
    packed_df = packing.pack_examples(
        make_documents_df(spark, edge_case_rows()), prompt_chars=lit(None)
    )
    actual = Counter()
    for sequence in packing.assemble_sequences(packed_df, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 2048
        )
        assert set(ids[sequence.n_tokens :]) <= {7}
        actual.update(
            (s.doc_id, s.start, *ids[s.offset :][: s.length]) for s in sequence.segments
        )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in edge_case_rows()]
    expected = (
        (doc_id, start, *ids[start : start + 2048])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    )
    assert actual == Counter(expected)


def test_layout_is_independent_of_input_partitioning(spark):
    documents_df = make_documents_df(
        spark, [(n, random_text(n % 50, 100 + n % 50 * 9)) for n in range(150)]
    )
    single_partition_df, multi_partition_df = (
        packing.tokenize_and_split(documents_df.repartition(n)) for n in (1, 3)
    )
    assert_rows_equal(
        packing.place_pieces(single_partition_df, 4),
        packing.place_pieces(multi_partition_df, 4),
    )


def test_empty_input_returns_no_sequences(spark):
    packed_df = packing.pack_examples(make_documents_df(spark, []))
    assert packing.assemble_sequences(packed_df).collect() == []
