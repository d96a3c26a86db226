"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the ``documents`` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from widesift.llm import exact_dedup, jobs, language_id, near_dedup, packing, pii
from widesift.session import get_session
from widesift.sources.tables import read_table, spread, write_table
from widesift.sources.workspace import resolve_output_folder

# Prior probability that a text is in none of the labelled languages.
UNKNOWN_PRIOR = 0.01


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the ``lang`` labels and drop texts unlikely to be in a known language."""
    model = language_id.fit_languages(docs)
    return language_id.filter_by_language(
        spread(docs), model, unknown_prior=UNKNOWN_PRIOR
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars`` for redacted texts."""
    return pii.redact_pii(
        spread(docs), pii.fit_pii_model(docs), length_column="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ids and position in a 2,048-token sequence."""
    return packing.pack_examples(spread(docs), prompt_chars=jobs.first_line_length())


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage's result is checkpointed as Parquet under the stage name in ``output`` and read back,
    so losing an executor recomputes at most part of one stage. ``output`` defaults to a new
    directory under ``spark.checkpoint.dir``.
    """
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_table(spark, sf_dir, jobs.DOCUMENTS)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder to write each stage to")
    args = parser.parse_args()
    packed_df = run(get_session("corpus pipeline"), args.input, args.output)
    packed_df.selectExpr(
        "count_if(offset = 0) AS n_sequences", "sum(length) AS n_tokens"
    ).show()


if __name__ == "__main__":
    main()
