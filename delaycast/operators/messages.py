"""Cleaning of decoded topic messages before scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions.messages import payload_text
from delaycast.functions.numbers import lenient_double, lenient_int
from delaycast.schemas import REQUIRED_MESSAGE_FIELDS
from delaycast.sources.topic import decode_topic

def _any_missing():
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_MESSAGE_FIELDS])


def drop_incomplete_messages(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Messages carrying all nine fields the scorer needs, still as text.

    ``""`` and unparseable numbers are not null and are kept; the relay's
    ``@lt`` and ``@timestamp`` are not required.
    """
    return decoded.filter(~_any_missing()).select(*keep, *REQUIRED_MESSAGE_FIELDS)


def message_numbers(messages: DataFrame) -> DataFrame:
    """Numbers of a message as doubles.

    The train number and departure delay go through lenient integers (``"12.7"``
    gives 12.0); the arrival delay is read directly, so its fraction survives and
    ``NaN`` stays ``NaN``.  The train number's text is kept as ``Id_treno``.
    """
    return messages.withColumns(
        {
            "Id_treno": F.col("numTreno"),
            "numTreno": lenient_int("numTreno").cast("double"),
            "ritardoPart": lenient_int("ritardoPart").cast("double"),
            "ritardoArr": lenient_double("ritardoArr"),
        }
    )


def quarantine_reasons(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Every record the scorer cannot use, with the first reason it fails.

    ``not_json``: not one valid UTF-8 JSON object; ``missing_field``: a required
    field absent or null; ``bad_number``: train number or departure delay is not a
    lenient integer.  One narrow pass, no join against the scored output; each
    step is its own projection so the payload is parsed and each number
    converted once.
    """
    decoded = decode_topic(records, keep=(*keep, "value"), with_validity=True)
    fields = decoded.select(*keep, "value", F.col("is_object").alias("_object"), *REQUIRED_MESSAGE_FIELDS)
    checked = fields.select(
        *keep,
        "value",
        "_object",
        _any_missing().alias("_missing"),
        lenient_int("numTreno").cast("double").alias("_num"),
        lenient_int("ritardoPart").cast("double").alias("_dep"),
    )
    bad_number = F.col("_num").isNull() | F.isnan("_num") | F.col("_dep").isNull() | F.isnan("_dep")
    reason = (
        F.when(~F.col("_object"), F.lit("not_json"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(bad_number, F.lit("bad_number"))
    )
    return checked.select(*keep, reason.alias("reason"), payload_text("value").alias("payload")).filter(
        F.col("reason").isNotNull()
    )


def duplicate_runs(decoded: DataFrame) -> DataFrame:
    """Runs (train number and departure text) that the topic carries twice or more."""
    rows = decoded.filter(F.col("numTreno").isNotNull() & F.col("oraPart").isNotNull())
    return (
        rows.groupBy("numTreno", "oraPart")
        .agg(
            F.count("*").alias("copies"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.size(F.collect_set("ritardoArr")).cast("long").alias("distinct_delays"),
        )
        .filter(F.col("copies") >= 2)
    )
