"""Streaming first sighting: each train number once, when a snapshot first shows it.

The emitted rows are also the key state: batch ``n`` anti-joins its first rows
against the rows emitted by batches before ``n`` and writes the rest as its own
partition.  State never expires; it is a table in the shared folder, checkpointed
with the stream's source position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from delaycast.operators.dedup import first_rows
from delaycast.streaming.ledger import COMPACT_EVERY, BatchTable

SIGHTING_SCHEMA = T.StructType(
    [
        T.StructField("numTreno", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("first_polled_at", T.TimestampType()),
    ]
)


class FirstSightingBatch:
    """``foreachBatch`` handler emitting train numbers not seen in earlier batches."""

    def __init__(self, spark: SparkSession, output_dir: str, compact_every: int = COMPACT_EVERY):
        self.table = BatchTable(spark, output_dir, SIGHTING_SCHEMA, compact_every=compact_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("numTreno").isNotNull())
        first = first_rows(rows, ["numTreno"], ["poll_id", "line_no", "polled_at"])
        seen = self.table.before(batch_id).select("numTreno")
        new = first.join(seen, "numTreno", "left_anti").withColumnRenamed("polled_at", "first_polled_at")
        self.table.write(new, batch_id)

    def sightings(self) -> DataFrame:
        return self.table.read().drop("batch_id")


def start_first_sighting_stream(
    snapshots: DataFrame, handler: FirstSightingBatch, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    writer = snapshots.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
