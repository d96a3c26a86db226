"""Test the backtracking encoder and the decoder against the SentencePiece library."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
import sentencepiece

from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_documents_df, edge_case_rows, read_document_rows
from widesift.errors import DataError
from widesift.llm import jobs, sentence_pieces
from widesift.llm.texts import read_tokenizer
from widesift.sources.tables import create_local_df


@pytest.fixture(scope="module")
def library():
    model = read_tokenizer(None, sentence_pieces.MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(library):
    return sentence_pieces.Codec(library.serialized_model_proto())


def test_encode_matches_sentencepiece_on_random_strings(library, codec):
    rng = random.Random(0)
    pieces = list(sentence_pieces.get_text_piece_ids(library))
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(4000)]
    for alphabet in ("ab ", " \n", "=-*", "thein", "0. ▁", "é🧿é"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randint(1, 90))) for _ in range(300)
        ]
    texts += [*pieces, *(" " * n + "x" for n in range(70))]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_eos=True
    )


def test_decode_matches_sentencepiece_on_random_ids(library, codec):
    rng = random.Random(1)
    edge_case_ids = [0, 1, 2, 35, 132, 153, 229, 198, 243, 162, 259, 272, 262, 28705]
    sequences = [rng.choices(edge_case_ids, k=rng.randint(1, 7)) for _ in range(5000)]
    sequences += [
        rng.choices(range(limit), k=20) for limit in (300, 32_000) for _ in range(500)
    ]
    assert codec.decode(pa.array(sequences)) == [
        library.decode(ids) for ids in sequences
    ]


def test_job_id_and_text_hashes_match_sentencepiece(spark, small_dir, library):
    expected = []
    for doc_id, text in read_document_rows(small_dir):
        ids = library.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in hash_inputs))
        )
    assert_rows_equal(jobs.piece_round_trip(spark, small_dir), expected)


def test_edge_case_rows_round_trip(spark, library):
    expected = [
        (doc_id, library.encode(text or "", add_eos=True))
        for doc_id, text in edge_case_rows()
    ]
    encoded_df = sentence_pieces.encode_texts(
        make_documents_df(spark, edge_case_rows()).coalesce(1)
    )
    assert_rows_equal(encoded_df, expected)
    assert_rows_equal(
        sentence_pieces.decode_ids(encoded_df),
        [(doc_id, library.decode(ids)) for doc_id, ids in expected],
    )


def test_decode_handles_null_and_out_of_range_ids(spark):
    rows = [(1, None), (2, []), (3, [272, None, 272]), (4, [-1, 32_000])]
    decoded_df = sentence_pieces.decode_ids(
        create_local_df(spark, rows, "doc_id long, ids array<int>").coalesce(1)
    )
    assert_rows_equal(decoded_df, [(1, ""), (2, ""), (3, "the the"), (4, " ⁇  ⁇ ")])


def test_encode_empty_table_returns_no_rows(spark):
    assert sentence_pieces.encode_texts(make_documents_df(spark, [])).collect() == []


def test_requires_tokenizer_dir_when_no_path_is_given(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(DataError, match="TOKENIZER_DIR"):
        sentence_pieces.encode_texts(make_documents_df(spark, []))
