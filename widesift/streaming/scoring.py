"""Streaming inference on raw input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from widesift.learning.artifacts import Scorer
from widesift.sources.storage import join
from widesift.streaming.monitors import StreamJob, create_checkpointed_writer


def score_stream(
    df: DataFrame, scorer: Scorer, keep: Sequence[str], output: str
) -> StreamJob:
    """Append each row's predicted probability to ``scores``.

    Scoring needs no fitting or shuffle, and the file sink's log guarantees exactly-once output.
    """
    scores_df = scorer.score(df, keep)
    path = join(output, "scores")
    writer = (
        create_checkpointed_writer(scores_df, output, "scores")
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(
        writer, lambda: df.sparkSession.read.schema(scores_df.schema).parquet(path)
    )
