"""Streaming ingest: snapshots land, messages go out, each key once.

Snapshots arrive either as snapshot-row files or as the export's CSV files
(``from_csv``: each file is one poll, see :func:`delaycast.sources.feed.snapshot_rows`).
Every micro-batch (one or more whole polls, in poll order) is handled by
:class:`delaycast.plans.ingest.IngestBatch` in ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from delaycast.plans.ingest import DAILY_KEY, TRAIN_KEY, IngestBatch


def start_ingest_stream(
    snapshots: DataFrame,
    handler: IngestBatch,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest on a stream of snapshot lines, checkpointing the source position."""
    writer = snapshots.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def sent_messages(handler: IngestBatch) -> DataFrame:
    """All messages the stream has sent so far, without the batch column."""
    return handler.output.read().drop("batch_id")


__all__ = ["DAILY_KEY", "TRAIN_KEY", "IngestBatch", "sent_messages", "start_ingest_stream"]
