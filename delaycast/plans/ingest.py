"""Ingest: repeated feed snapshots to one outgoing message per run.

Per key (the train-number text, or export day and train number) only the first
row by (poll time, poll, line) counts.  It is sent if both of its times parse;
otherwise the key is used up and later rows of it are never sent.  Times become
UTC ISO text, the origin's region is attached and nulls become ``""``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.config import LOCAL_OFFSET_HOURS, new_work_dir
from delaycast.functions.messages import encode_message
from delaycast.functions.text import empty_if_null
from delaycast.functions.times import format_epoch_iso, local_epoch_seconds
from delaycast.operators.dedup import first_rows, near_first_sighting
from delaycast.operators.regions import attach_region, region_dimension
from delaycast.schemas import FEED_FIELDS, INGEST_COLUMNS, MESSAGE_FIELDS
from delaycast.sources.feed import snapshot_rows
from delaycast.sources.sinks import to_topic_records, write_topic_files
from delaycast.sources.tables import read_table
from delaycast.streaming.ledger import COMPACT_EVERY, BatchTable

TRAIN_KEY = ["numTreno"]
DAILY_KEY = ["feed_day", "numTreno"]
#: Up to so many partitions, a task writes the rows it deals out straight to files; for more, it holds them in memory.
UNBUFFERED = 200


def first_per_key(feed_rows: DataFrame, keys: list[str] = TRAIN_KEY) -> DataFrame:
    """The first snapshot row of every key (rows without a train number skipped).

    Rows are dealt out by key before their text is sorted.  A task that reads a large part of
    the feed would otherwise sort all first sightings of that part at once.
    """
    rows = near_first_sighting(feed_rows.filter(F.col("numTreno").isNotNull()), keys)
    many = int(feed_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) > UNBUFFERED
    return first_rows(rows.repartition(UNBUFFERED, *keys) if many else rows.repartition(*keys), keys, FEED_FIELDS)


def messages_from_first_rows(
    first: DataFrame, dimension: DataFrame, keys: list[str] = TRAIN_KEY, zone: str | None = None
) -> DataFrame:
    """Messages for the first rows whose two times parse, with the origin's region."""
    shift = LOCAL_OFFSET_HOURS * 3600 if zone is None else 0
    parsed = first.withColumns(
        {"_dep": local_epoch_seconds("oraPart", zone) - shift, "_arr": local_epoch_seconds("oraArr", zone) - shift}
    )
    sendable = parsed.filter(F.col("_dep").isNotNull() & F.col("_arr").isNotNull())
    converted = sendable.withColumns({"oraPart": format_epoch_iso(F.col("_dep")), "oraArr": format_epoch_iso(F.col("_arr"))})
    with_region = attach_region(converted, dimension)
    extra = [k for k in keys if k not in MESSAGE_FIELDS]
    return with_region.select(*extra, *[empty_if_null(f).alias(f) for f in INGEST_COLUMNS])


def ingest_messages(
    feed_rows: DataFrame, dimension: DataFrame, keys: list[str] = TRAIN_KEY, zone: str | None = None
) -> DataFrame:
    """Outgoing messages of a table of snapshot lines: one per sent key.

    Times shift back by the fixed summer offset, or follow ``zone`` if given.
    """
    return messages_from_first_rows(first_per_key(feed_rows, keys), dimension, keys, zone)


def publishable(messages: DataFrame) -> DataFrame:
    """Messages as the topic carries them: one JSON object of eleven text fields."""
    return messages.select("numTreno", encode_message(MESSAGE_FIELDS).alias("value"))


def _ledger_schema(keys: list[str]) -> T.StructType:
    fields = [T.StructField("feed_day", T.DateType())] if "feed_day" in keys else []
    return T.StructType([*fields, *[T.StructField(f, T.StringType()) for f in FEED_FIELDS]])


def _message_schema(keys: list[str]) -> T.StructType:
    fields = [T.StructField("feed_day", T.DateType())] if "feed_day" in keys else []
    return T.StructType([*fields, *[T.StructField(f, T.StringType()) for f in INGEST_COLUMNS]])


class IngestBatch:
    """Ingest of one batch of snapshot lines after another, as a ``foreachBatch`` handler or in batch jobs.

    1. The batch's first row per key (``min_by``, partial per task);
    2. an anti-join against the keys of earlier batches, read from the key ledger;
    3. the new keys' first rows are written to the ledger as batch ``n``'s partition,
       whether or not they will be sent (a key is used up by its first row);
    4. messages are built from that partition (a written table, so the lineage is
       cut) and written as batch ``n``'s output, and optionally published.

    Steps 3 and 4 overwrite only batch ``n``'s partitions and step 2 reads only
    batches before ``n``, so a batch replayed after a stop gives the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        station_regions: DataFrame,
        output_dir: str,
        ledger_dir: str,
        keys: list[str] = TRAIN_KEY,
        topic_dir: str | None = None,
        publish: Callable[[DataFrame, int], None] | None = None,
        from_csv: bool = False,
        compact_every: int = COMPACT_EVERY,
    ):
        self.keys = list(keys)
        self.from_csv = from_csv
        self.dimension = region_dimension(station_regions)
        by_day = ("feed_day",) if "feed_day" in self.keys else ()
        self.ledger = BatchTable(spark, ledger_dir, _ledger_schema(self.keys), by_day, compact_every)
        self.output = BatchTable(spark, output_dir, _message_schema(self.keys), compact_every=compact_every)
        self.topic_dir = topic_dir
        self.publish = publish

    def seen_keys(self, batch: DataFrame, batch_id: int) -> DataFrame:
        earlier = self.ledger.before(batch_id)
        if "feed_day" in self.keys:
            days = [r[0] for r in batch.select("feed_day").distinct().collect()]
            earlier = earlier.filter(F.col("feed_day").isin(days))
        return earlier.select(*self.keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.from_csv:
            batch = snapshot_rows(batch)
        first = first_per_key(batch, self.keys)
        new = first.join(self.seen_keys(batch, batch_id), self.keys, "left_anti")
        self.ledger.write(new, batch_id)
        messages = messages_from_first_rows(self.ledger.of_batch(batch_id), self.dimension, self.keys)
        self.output.write(messages, batch_id)
        sent = self.output.of_batch(batch_id)
        if self.topic_dir:
            records = to_topic_records(publishable(sent), F.col("value"))
            write_topic_files(records, f"{self.topic_dir}/batch_id={batch_id}", mode="overwrite")
        if self.publish:
            self.publish(sent, batch_id)


def ingest_once(spark: SparkSession, tables_dir: str, state_dir: str, keys: list[str] = TRAIN_KEY) -> DataFrame:
    """Publish the feed's messages that no earlier run on ``state_dir`` has sent, and return them.

    ``state_dir`` holds the seen keys (``seen``, by export day for the daily key), the
    messages (``sent``), the topic's records (``topic``) and the finished runs (``runs``).
    A run that stopped half-way is repeated by the next one under its own number.
    """
    regions = read_table(spark, tables_dir, "station_regions")
    handler = IngestBatch(spark, regions, f"{state_dir}/sent", f"{state_dir}/seen", keys, topic_dir=f"{state_dir}/topic")
    runs = BatchTable(spark, f"{state_dir}/runs", T.StructType([T.StructField("finished_at", T.TimestampType())]))
    last = runs.read().agg(F.max("batch_id")).first()[0]
    number = 0 if last is None else last + 1
    handler(read_table(spark, tables_dir, "feed_rows"), number)
    runs.write(spark.range(1).select(F.current_timestamp().alias("finished_at")), number)
    by_day = [k for k in keys if k not in INGEST_COLUMNS]
    return handler.output.of_batch(number).select(*by_day, *INGEST_COLUMNS)


def feed_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Publish one message per train-number text, first sighting wins, and return the messages.

    Trains seen by earlier runs on the same ``state_dir`` are not sent again (see
    :func:`ingest_once`); without one, the run starts afresh.
    """
    return ingest_once(spark, tables_dir, state_dir or new_work_dir(spark, "ingest"))


def feed_ingest_daily_key(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """As :func:`feed_ingest`, with one message per export day and train-number text."""
    return ingest_once(spark, tables_dir, state_dir or new_work_dir(spark, "ingest-daily"), DAILY_KEY)


def feed_publish_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that :func:`feed_ingest` puts on a new topic: each one's JSON text and train number."""
    state = new_work_dir(spark, "ingest")
    feed_ingest(spark, tables_dir, state)
    value = F.col("value").cast("string")
    return spark.read.parquet(f"{state}/topic").select(F.get_json_object(value, "$.numTreno").alias("numTreno"), value.alias("value"))
