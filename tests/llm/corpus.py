"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from widesift.sources.tables import create_local_df

# Names that collide with the operators' own columns or are awkward to reference.
CONFLICTING_COLUMN_NAMES = (
    "row_key _row_key _salt _maybe _word _bits _verdict _findings kept group_size node other count "
    "score ids spans start length offset sequence_id repeat features position size a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "1234 !!! 56.7",
    "x",
    "  two  spaces ▁marked▁▁ and no-break space ",
    "Größe İstanbul ΟΔΟΣ é J̌ ﬁ \x00\x1c\x85�",
    "日本語のテキスト。🧿𐍈 👩‍👩‍👧",
    "<s> </s> <unk> <0x41> <|endoftext|>. it's.'s",
    " " * 70 + "a" * 300 + "=" * 70,
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs and append columns with conflicting names."""
    df = create_local_df(spark, rows, "doc_id long, text string").coalesce(2)
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_document_rows(data_dir: str) -> list[tuple]:
    """Read ``(doc_id, text)`` pairs from the documents table in ``data_dir`` without Spark."""
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return edge-case texts, two very long texts, a null id, a duplicate row and a duplicate id."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, random_text(1, 60_000), "té" * 20_000], first_id)
    )
    duplicate = (first_id - 1, random_text(2, 30))
    return [
        *rows,
        (None, random_text(3, 30)),
        duplicate,
        duplicate,
        (first_id - 1, random_text(4, 30)),
    ]


def random_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra si to vu we ba do"
) -> str:
    """Generate random lowercase words; different seeds produce unrelated texts."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def id_sort_key(doc_id: int | None) -> tuple:
    """Return a sort key that orders ids ascending, nulls last."""
    return doc_id is None, doc_id or 0
