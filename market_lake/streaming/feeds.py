"""Streaming feed normalisation and feed health counters."""

from pyspark.sql import DataFrame

from ..operators.feeds import feed_summary, normalize_responses, validate_feed
from .common import start_merged_aggregate, trigger_kwargs


def start_normalize(responses: DataFrame, out: str, checkpoint: str, trigger: str | None = "availableNow"):
    """Normalise responses as they arrive into a Parquet folder.  Spark's
    file sink commits each batch in its log, so a restart neither loses nor
    repeats a response."""
    return (
        normalize_responses(responses)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_kwargs(trigger))
        .start()
    )


def start_feed_summary(responses: DataFrame, out_root: str, name: str, checkpoint: str,
                       trigger: str | None = "availableNow"):
    """Keep the per exchange and day counters current; the counts live in
    the checkpointed state store, so restarts never count twice, and each
    batch merges the days it changed into the published table."""
    summary = feed_summary(validate_feed(normalize_responses(responses)))
    return start_merged_aggregate(summary, ["exchange", "day"], out_root, name, checkpoint, trigger)
