"""End-to-end tests that each corpus pipeline stage processes the previous stage's output."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import stored
from tests.llm.corpus import random_text
from widesift.llm.texts import read_tokenizer
from widesift.llm.word_tokens import ID_TYPE, TOKENIZER_FILE

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
        "n_chars": pa.int64(),
        **dict.fromkeys(["kept", "_row_key", "_verdict", "_redacted"], pa.string()),
    }
)


def write_documents(data_dir, rows):
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": len(text or ""),
            "kept": "extra",
        }
        for doc_id, text, lang in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, SCHEMA), data_dir / "documents.parquet"
    )
    return str(data_dir)


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path, output):
    # The email address is synthetic test data.
    text = random_text(1, 300)
    pii_text = f"{random_text(2, 20)} mail a.b@example.com {random_text(3, 20)}"
    rows = [
        (1, text, "one"),
        (2, text.replace(" ", "  "), "one"),
        (3, f"{text} and more", None),
        (4, None, None),
        (5, "1234 ... 5678", "one"),
        (6, pii_text, "one"),
        *[(7, random_text(4, 5_000), "one")] * 2,
        (8, "Это текст на другом языке", None),
        (None, random_text(5, 60, "sch ung ich eit zer ö"), "two"),
    ]
    pieces = corpus_pipeline.run(
        spark, write_documents(tmp_path, rows), output
    ).collect()

    *stage_outputs, _ = (stored(output, name) for name, _ in corpus_pipeline.STAGES)
    doc_ids = [
        sorted(row["doc_id"] or 0 for row in stage_rows) for stage_rows in stage_outputs
    ]
    assert doc_ids == [
        [0, 1, 2, 3, 6, 7, 7],
        [0, 2, 3, 6, 7],
        [0, 2, 6, 7],
        [0, 2, 6, 7],
    ]
    expected = {row["doc_id"]: row for row in stored(tmp_path, "documents.parquet")}
    redacted = pii_text.replace("a.b@example.com", "<EMAIL>")
    expected[6] |= {"text": redacted, "n_chars": len(redacted)}
    assert all(row == expected[row["doc_id"]] for row in stage_outputs[-1])

    tokenizer = Tokenizer.from_buffer(read_tokenizer(None, TOKENIZER_FILE))
    packed_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        packed_ids[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    assert packed_ids == {
        row["doc_id"]: [*tokenizer.encode(row["text"]).ids, 1]
        for row in stage_outputs[-1]
    }


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
