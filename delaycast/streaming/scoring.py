"""Streaming scoring and live aggregates over the message topic.

The scoring transform is the batch one applied to a streaming DataFrame: narrow,
no shuffle, models loaded once when the query is defined.  Documents are written
per micro-batch into the batch's own partition (and optionally as bulk index
files), so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from delaycast.functions.times import parse_iso_utc
from delaycast.plans.reports import mean_valid_arrival, region_totals
from delaycast.plans.scoring import DOC_SCHEMA, POSITION, score_records
from delaycast.plans.training import DelayModel
from delaycast.schemas import SCORED_FIELDS
from delaycast.sources.sinks import write_index_bulk
from delaycast.streaming.ledger import BatchTable

SCORED_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *DOC_SCHEMA.fields]
)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


class DocumentsBatch:
    """``foreachBatch`` handler writing a batch's documents, replay-safe."""

    def __init__(self, spark: SparkSession, output_dir: str, index_dir: str | None = None, index: str = "tap"):
        self.table = BatchTable(spark, output_dir, SCORED_SCHEMA)
        self.index_dir = index_dir
        self.index = index

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id)
        if self.index_dir:
            docs = self.table.of_batch(batch_id).select(*SCORED_FIELDS)
            write_index_bulk(docs, f"{self.index_dir}/batch_id={batch_id}", index=self.index, mode="overwrite")

    def documents(self) -> DataFrame:
        return self.table.read().drop("batch_id")


def start_scoring_stream(
    records: DataFrame,
    model: DelayModel,
    handler: DocumentsBatch,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Score a stream of topic records into documents, checkpointing offsets."""
    scored = score_records(records, model, keep=POSITION)
    writer = scored.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()


class TotalsBatch:
    """``foreachBatch`` handler of update-mode totals: each batch writes the keys it
    changed; the current totals are the latest row per key."""

    def __init__(self, spark: SparkSession, output_dir: str, schema: T.StructType, keys: list[str]):
        self.table = BatchTable(spark, output_dir, schema)
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id)

    def current(self) -> DataFrame:
        from delaycast.streaming.ledger import latest_per_key

        return latest_per_key(self.table.read(), self.keys)


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("regione", T.StringType()),
        T.StructField("docs", T.LongType()),
        T.StructField("avg_pred", T.DoubleType()),
        T.StructField("max_pred", T.DoubleType()),
        T.StructField("avg_arr", T.DoubleType()),
    ]
)


def start_region_totals_stream(
    records: DataFrame, model: DelayModel, handler: TotalsBatch, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Running per-region totals of scored documents; state is checkpointed."""
    totals = region_totals(score_records(records, model, keep=POSITION))
    writer = totals.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, None).start()


#: How late a message may come after its departure and still count: producers re-send
#: for up to two days.  Hours stay open that long; the latest ones are not yet emitted.
LATENESS = "3 days"


#: How long after its message a train may depart.  Later ones are errors: a single message
#: dated next year would close all hours before it.
AHEAD = "2 days"


def hourly_region_series(scored: DataFrame, watermark: str = LATENESS) -> DataFrame:
    """Per region and departure hour, finalised once the watermark passes the hour.

    ``scored`` has the messages' broker time as ``timestamp``.
    """
    timed = scored.withColumn("dep_ts", parse_iso_utc("oraPart")).filter(F.col("dep_ts") <= F.col("timestamp") + F.expr(f"interval {AHEAD}"))
    agg = (
        timed.withWatermark("dep_ts", watermark)
        .groupBy("regione", F.window("dep_ts", "1 hour").alias("w"))
        .agg(F.count("*").alias("docs"), mean_valid_arrival().alias("avg_arr"), F.avg("prediction").alias("avg_pred"))
    )
    return agg.select("regione", F.col("w.start").alias("hour_start"), "docs", "avg_arr", "avg_pred")


def start_hourly_region_stream(
    records: DataFrame,
    model: DelayModel,
    output_dir: str,
    checkpoint_dir: str,
    watermark: str = LATENESS,
    available_now: bool = False,
) -> StreamingQuery:
    """Append each finished (region, hour) row once to a Parquet sink (exactly once)."""
    series = hourly_region_series(score_records(records, model, keep=(*POSITION, "timestamp")), watermark)
    writer = (
        series.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, None).start()
