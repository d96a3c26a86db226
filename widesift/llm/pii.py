"""PII detection and redaction using patterns and a skip-chain conditional random field (CRF).

Patterns detect addresses and numbers, and their matches are always retained. The CRF adds three
entity types: ``name``, ``secret``, and ``telephone`` for numbers without a country code. Its skip
edges propagate evidence from an unambiguous mention ("Dr. Okafor", "okafor@...") to mentions
without context cues elsewhere in the same document.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from widesift.functions.columns import unique_column_name
from widesift.llm import skip_chain
from widesift.llm.pii_examples import make_example
from widesift.llm.pii_features import N_FEATURES, Tokens
from widesift.llm.pii_patterns import pattern_spans
from widesift.llm.skip_chain import Beliefs, Graph, Weights
from widesift.llm.texts import (
    select_id_and_text,
    map_texts,
    slice_batches,
    make_text_udf,
)
from widesift.llm.words import as_numpy
from widesift.operators.sampling import sample_by_lowest_hash

# Pattern-matched tokens get their own label, which can provide evidence for a name.
LABELS = ("other", "name", "secret", "telephone", "matched")

_PASSAGE_CHARS = 400
_EXAMPLES_PER_STEP = 20
# Belief propagation messages for this much text fit in the CPU cache.
_GRAPH_BYTES = 1 << 17


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is limited to ``shards`` times ``passages`` passages."""

    shards: int = 4
    passages: int = 800
    epochs: int = 4
    seed: int = 42


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def fit_pii_model(
    documents: DataFrame, training: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> Weights:
    """Train the CRF on passages sampled from the documents and injected with synthetic PII.

    Passages are sampled by row hash. Each shard is trained in one task and the weights are averaged
    (Mann et al., 2009). An empty input still produces a model, trained on synthetic text only.
    """
    spark = documents.sparkSession
    row_hash = xxhash64("doc_id", "text", lit(training.seed))
    start = pmod(row_hash, greatest(length("text") - _PASSAGE_CHARS, lit(1))) + 1
    candidates = select_id_and_text(documents).select(
        row_hash.alias("ticket"),
        substring("text", start.cast("int"), _PASSAGE_CHARS).alias("text"),
    )
    sample_size = training.shards * training.passages
    sample = sample_by_lowest_hash(
        candidates, col("ticket"), sample_size, documents.count()
    )
    passages = sample.toArrow()["text"].to_pylist() or [""]

    shards = spark.range(training.shards, numPartitions=training.shards)
    fitted = shards.mapInArrow(
        partial(_fit_shards, training, passages), "weights array<float>"
    )
    mean_weights = np.mean(list(fitted.toArrow()["weights"].to_numpy()), axis=0)
    return Weights.over(mean_weights, len(LABELS))


def find_pii(documents: DataFrame, model: Weights) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``by_pattern``) for every row.

    Offsets are in code points, end exclusive. Spans are sorted by start, then by their order in
    ``pii_patterns.PII_TYPES``. Spans predicted by the model never overlap another span. Null and
    empty texts have no spans, and null and duplicate ids pass through. No shuffle is required.
    """
    return map_texts(
        select_id_and_text(documents),
        lambda rows: {
            "spans": [spans for _, spans in label_texts(model, rows["text"])]
        },
        "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>",
    )


def redact_pii(
    documents: DataFrame, model: Weights, length_column: str | None = None
) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a tag for its type, such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's tag. No rows are dropped, and texts without
    spans, including null texts, are unchanged. Other columns are preserved, except that
    ``length_column``, if present, is updated with the new length of each redacted text.
    """
    redact_udf = make_text_udf(
        lambda texts: {
            "text": [_redact(*labeled) for labeled in label_texts(model, texts)]
        },
        "text string",
    )
    temp_column = unique_column_name(documents, "redacted")
    redacted = documents.withColumn(temp_column, redact_udf(col("text")))
    new_values = {"text": col(temp_column).text}
    if length_column in documents.columns:
        new_values[length_column] = length(new_values["text"])
    updates = {column: coalesce(value, column) for column, value in new_values.items()}
    return redacted.withColumns(updates).drop(temp_column)


def label_texts(model: Weights, texts: pa.Array) -> Iterator[tuple[str, list[tuple]]]:
    """Yield each text with its PII spans.

    Each token gets the label with the highest marginal probability. Repeated mentions without
    context cues can reinforce each other into a false positive, so a label is suppressed if none
    of the mentions has supporting evidence.
    """
    for rows in slice_batches(
        [pa.RecordBatch.from_pydict({"text": texts})], _GRAPH_BYTES
    ):
        batch_texts = as_numpy(rows["text"])
        matches, tokens = list(map(pattern_spans, batch_texts)), Tokens(batch_texts)
        graph, has_evidence = tokens.graph(matches)
        labels = Beliefs(graph, model).marginals.argmax(axis=0)
        labels[(labels == LABELS.index("matched")) | ~has_evidence] = 0
        spans = [[(*span, True) for span in doc_spans] for doc_spans in matches]
        for row, label, start, end in tokens.runs(labels):
            spans[row].append((LABELS[label], start, end, False))
        yield from zip(
            batch_texts,
            (sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans),
        )


def _label_span_tokens(
    tokens: Tokens, spans: Sequence[Sequence[tuple]], label: str | None = None
) -> np.ndarray:
    """Label the tokens in each span with ``label``, defaulting to the span's PII type."""
    return tokens.paint(
        [(LABELS.index(label or kind), start, end) for kind, start, end in doc_spans]
        for doc_spans in spans
    )


def _redact(text: str, spans: list[tuple]) -> str | None:
    """Return the text with its spans replaced by tags, or ``None`` if there are no spans."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _fit_shards(
    training: TrainingConfig, passages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        rng = random.Random(f"{training.seed}:{shard}")
        indices = range(shard * training.passages, (shard + 1) * training.passages)
        examples = [
            make_example(rng, passages[index % len(passages)]) for index in indices
        ]
        starts = range(0, len(examples), _EXAMPLES_PER_STEP)
        graphs = [
            _labelled_graph(examples[start : start + _EXAMPLES_PER_STEP])
            for start in starts
        ]
        weights = skip_chain.fit(graphs, N_FEATURES, len(LABELS), training.epochs)
        yield pa.RecordBatch.from_pydict({"weights": [weights]})


def _labelled_graph(examples: list[tuple]) -> tuple[Graph, np.ndarray]:
    texts, gold_spans = zip(*examples)
    matches = list(map(pattern_spans, texts))
    tokens = Tokens(texts)
    labels = np.maximum(
        _label_span_tokens(tokens, gold_spans),
        _label_span_tokens(tokens, matches, "matched"),
    )
    graph, _ = tokens.graph(matches)
    return graph, labels
