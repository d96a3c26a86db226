"""Predefined ``(spark, data_dir)`` jobs for a directory with ``documents`` and related tables.

Each job applies one operator to a whole table. Jobs with large outputs return digests instead,
which can be used to compare runs or implementations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    instr,
    sha2,
    size,
    transform,
)

from widesift.llm import (
    exact_dedup,
    language_id,
    licenses,
    near_dedup,
    packing,
    pii,
    pii_patterns,
    quality,
    sentence_pieces,
    top_k,
)
from widesift.llm.texts import text_or_empty
from widesift.sources.tables import read_table, spread

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
LABELS = "labels"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned to use all cores."""
    return spread(read_table(spark, data_dir, DOCUMENTS))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every license notice in the documents, with its location and match coverage."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantised inner product."""
    embeddings_df = read_table(spark, data_dir, EMBEDDINGS)
    vectors_df = embeddings_df.select(
        "vec_id", top_k.quantise(col("embedding")).alias("vector")
    )
    return top_k.top_inner_products(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and hash the ids and decoded text."""
    encoded_df = sentence_pieces.encode_texts(
        read_documents(spark, data_dir), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents, and predict on all."""
    is_held_out = _in_fold(2, 4)
    model = language_id.fit_languages(
        read_table(spark, data_dir, DOCUMENTS).filter(~is_held_out)
    )
    predictions_df = language_id.identify_languages(
        read_documents(spark, data_dir), model
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash the pattern-based PII matches in each document, and list all PII spans."""
    model = pii.fit_pii_model(read_table(spark, data_dir, DOCUMENTS))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(pii_type: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == pii_type)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return pii.find_pii(read_documents(spark, data_dir), model).select(
        "doc_id",
        *(
            count_matches(pii_type).alias(f"n_{pii_type}")
            for pii_type in pii_patterns.PII_TYPES
        ),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's retained copy and text hash, ignoring whitespace."""
    normalized_text = exact_dedup.remove_whitespace(text_or_empty())
    digest_cols = {"text_sha256": sha2(normalized_text, 256)}
    return exact_dedup.exact_duplicates(
        read_table(spark, data_dir, DOCUMENTS), carry=digest_cols
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    pieces_df = packing.tokenize_and_split(
        spread(documents), prompt_chars=first_line_length()
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    packed_df = packing.place_pieces(
        checksummed_df, packing.estimate_pool_count(documents)
    )
    piece_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return packed_df.select(*piece_cols, "sequence_id", "offset", "loss_tokens")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality ranking model on two thirds of the labels, and score all documents."""
    is_held_out = _in_fold(1, 3)
    train_labels_df = read_table(spark, data_dir, LABELS).filter(~is_held_out)
    scored_df = quality.classify_quality(
        read_documents(spark, data_dir), train_labels_df
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "strength"
    )


def first_line_length() -> Column:
    """Return a plain document's prompt length: its first line and newline, or 0 if no newline."""
    return instr("text", "\n")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
