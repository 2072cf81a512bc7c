"""First sighting of each key in an ordered feed.

The feed is re-fetched whole at every poll, so a run appears in every later
snapshot.  "First wins" keeps, per key, the row that is smallest in a given order
(poll time, poll, line).  It is an aggregation with ``min_by`` rather than a window:
each task reduces its rows to one per key before the shuffle, so a key seen in a
third of all rows still moves one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.schemas import FEED_ORDER


def first_rows(
    df: DataFrame,
    keys: list[str],
    payload: list[str],
    order: list[str] = FEED_ORDER,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the first row by ``order``.

    With ``count_as`` the number of rows per key is added under that name.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    aggs = [first.alias("_first")]
    if count_as:
        aggs.append(F.count("*").alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_first").getField(c).alias(c) for c in payload if c not in keys],
                      *([count_as] if count_as else []))


#: Size of the filter of first sightings.  However many keys there are, it has no more bits.
FILTER_BITS = 1 << 26


def near_first_sighting(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows polled when their key was first seen, and few others.

    :func:`first_rows` sorts each task's rows, because their text doesn't fit a hash
    aggregate.  On a feed that repeats its runs at every poll, a task would hold its whole part
    of the feed for that.  Here only times are aggregated.  A filter of fixed size, joined as
    a small table of 64 bits a row, then keeps the other rows from the sort.  It can't
    lose a first row; a crowded one only lets more pass.
    """
    at = F.coalesce(F.unix_micros("polled_at"), F.lit(-(1 << 63)))
    seen = df.groupBy(*keys).agg(F.min(at).alias("_at"))
    bit = F.pmod(F.xxhash64(*keys, "_at"), F.lit(FILTER_BITS))
    one = F.expr("shiftleft(1L, cast(_bit % 64 as int))")
    words = seen.select(bit.alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word")).agg(F.bit_or(one).alias("_bits"))
    marked = df.withColumn("_at", at).withColumn("_bit", bit)
    passes = (F.shiftright("_bit", 6) == F.col("_word")) & (F.getbit("_bits", F.col("_bit") % 64) == 1)
    return marked.join(F.broadcast(words), passes, "left_semi").drop("_at", "_bit")


def first_row_per_train(feed_rows: DataFrame) -> DataFrame:
    """Where each train-number text was first seen, and how often it was seen."""
    rows = feed_rows.filter(F.col("numTreno").isNotNull())
    out = first_rows(rows, ["numTreno"], ["poll_id", "line_no", "polled_at"], count_as="sightings")
    return out.select("numTreno", "poll_id", "line_no", F.col("polled_at").alias("first_polled_at"), "sightings")
