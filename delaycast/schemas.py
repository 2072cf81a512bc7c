"""Field names and schemas of the feed, the history export and the topic.

The feed keeps its original (Italian) field names on the wire and in every table,
so that rows can be compared with the export files directly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The ten positional fields of a feed or history export line, in file order:
#: service class, train number, origin, departure time, departure delay,
#: destination, arrival time, arrival delay, measures, service changes.
FEED_FIELDS = [
    "categoria",
    "numTreno",
    "stazPart",
    "oraPart",
    "ritardoPart",
    "stazArr",
    "oraArr",
    "ritardoArr",
    "provvedimenti",
    "variazioni",
]

#: Schema of an export file read as text, one column per positional field.
FEED_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])

#: What the CSV reader takes an empty field for.  No export holds this text, so that
#: empty fields (null) and quoted empty texts ("") stay apart.
CSV_NULL = "\u0000"

#: Keys of a published message, in publishing order: the ten feed fields with the
#: origin's region inserted after the destination.
MESSAGE_FIELDS = [
    "categoria",
    "numTreno",
    "stazPart",
    "oraPart",
    "ritardoPart",
    "stazArr",
    "regione",
    "oraArr",
    "ritardoArr",
    "provvedimenti",
    "variazioni",
]

#: Columns of an ingest output row: the train number (the key) first, then the
#: other message fields in publishing order.
INGEST_COLUMNS = ["numTreno", *[f for f in MESSAGE_FIELDS if f != "numTreno"]]

#: Keys the scorer decodes from a message, all as text.  ``@lt`` is declared but
#: nothing produces it; ``@timestamp`` is the relay's ingest stamp.
DECODED_KEYS = [
    "numTreno",
    "regione",
    "@lt",
    "ritardoArr",
    "oraPart",
    "categoria",
    "stazArr",
    "stazPart",
    "ritardoPart",
    "oraArr",
    "@timestamp",
]
DECODED_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in DECODED_KEYS])

#: Column names used for the two relay keys once decoded.
DECODED_COLUMN = {"@lt": "at_lt", "@timestamp": "at_timestamp"}

#: Fields a message must carry (non-null) to be scored.
REQUIRED_MESSAGE_FIELDS = [
    "categoria",
    "numTreno",
    "stazPart",
    "ritardoPart",
    "stazArr",
    "ritardoArr",
    "oraPart",
    "oraArr",
    "regione",
]

#: Fields of a scored document, in index order.
SCORED_FIELDS = [
    "categoria",
    "regione",
    "numTreno",
    "stazPart",
    "ritardoPart",
    "stazArr",
    "ritardoArr",
    "prediction",
    "oraPart",
    "oraArr",
    "Id_treno",
]

#: Kafka-shaped columns of a topic record.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

#: Order in which snapshot lines were seen: poll time, poll, line in the file.
FEED_ORDER = ["polled_at", "poll_id", "line_no"]


def is_header_line(fields: list[str] = FEED_FIELDS) -> Column:
    """True for an export's header line: every field equals its own column name."""
    return reduce(lambda a, b: a & b, [F.col(f).eqNullSafe(F.lit(f)) for f in fields])


def is_blank_line(fields: list[str] = FEED_FIELDS) -> Column:
    """True for a blank line: every field is null."""
    return reduce(lambda a, b: a & b, [F.col(f).isNull() for f in fields])
