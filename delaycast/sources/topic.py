"""The message topic: one JSON object per run, published by the ingest job.

:func:`topic_stream` subscribes to Kafka; :func:`topic_file_stream` reads Parquet
files with Kafka's record columns (``partition``, ``offset``, ``timestamp``,
``key``, ``value``) for replays and offline runs.  :func:`decode_topic` turns either
into the declared text fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.functions.messages import decode_message
from delaycast.schemas import DECODED_COLUMN, DECODED_KEYS, TOPIC_SCHEMA


def kafka_source_options(
    bootstrap_servers: str,
    topic: str = "data",
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of the Kafka source for one topic."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "data",
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; ``earliest`` applies on the first start only.

    With ``fail_on_data_loss`` off, offsets deleted from the topic are skipped.
    Needs the Kafka connector on the classpath.
    """
    options = kafka_source_options(
        bootstrap_servers, topic, starting_offsets, fail_on_data_loss, max_offsets_per_trigger, min_partitions
    )
    return spark.readStream.format("kafka").options(**options).load()


def topic_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of Kafka-shaped Parquet record files landing in ``path``, oldest first."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def decode_topic(
    records: DataFrame, keep: tuple[str, ...] = ("partition", "offset"), with_validity: bool = False
) -> DataFrame:
    """Decode each payload into the declared keys, as text columns.

    ``@lt`` and ``@timestamp`` become ``at_lt`` and ``at_timestamp``.  A payload
    that is not one valid JSON object gives nulls in every field; with
    ``with_validity`` a boolean ``is_object`` column says which payloads were.
    """
    # The record is decoded by a generator (``inline`` of a one-element array): it
    # runs once per message, and filters on the decoded fields stay above it.  In a
    # projection the optimizer would push such filters below it and substitute the
    # parse into every field the filter reads.
    record = F.struct(*[F.col(c) for c in keep], decode_message("value").alias("_msg"))
    parsed = records.select(F.inline(F.array(record)))
    return parsed.select(
        *keep,
        *([F.col("_msg").isNotNull().alias("is_object")] if with_validity else []),
        *[F.col("_msg").getField(k).alias(DECODED_COLUMN.get(k, k)) for k in DECODED_KEYS],
    )
