"""Monitoring reports on the feed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions.times import local_date
from delaycast.operators.dedup import first_rows
from delaycast.operators.regions import attach_region
from delaycast.schemas import FEED_ORDER, is_blank_line, is_header_line

def _order():
    return F.struct(*[F.col(c) for c in FEED_ORDER])


def feed_corrections(feed_rows: DataFrame) -> DataFrame:
    """Runs whose arrival delay changed between snapshots of one export day.

    A run appears at most once or twice per poll, and a day has a bounded number
    of polls, so the sets of distinct delay texts and polls of one run-day are
    small.  Counting them as set sizes keeps the whole report one hash aggregation,
    partial in each task, instead of a three-way expansion for two distinct counts.
    """
    rows = feed_rows.filter(F.col("numTreno").isNotNull() & F.col("ritardoArr").isNotNull() & ~is_header_line())
    return (
        rows.groupBy("feed_day", "numTreno")
        .agg(
            F.min_by("ritardoArr", _order()).alias("first_value"),
            F.max_by("ritardoArr", _order()).alias("last_value"),
            F.size(F.collect_set("ritardoArr")).cast("bigint").alias("values"),
            F.size(F.collect_set("poll_id")).cast("bigint").alias("polls"),
        )
        .filter(F.col("values") >= 2)
    )


def snapshot_growth(feed_rows: DataFrame) -> DataFrame:
    """Per poll: lines, blank and header lines, and train numbers seen first there.

    ``new_trains`` counts train numbers whose first row over the whole feed lies in
    the poll; ``new_trains_day`` does the same per export day.  Both come from one
    aggregation by (day, train): a train's first row overall is the earliest of
    its per-day first rows, so the second step reduces that small result by
    train.  With the per-poll counts, the feed is scanned twice.
    """
    per_poll = feed_rows.groupBy("poll_id").agg(
        F.min("polled_at").alias("polled_at"),
        F.min("feed_day").alias("feed_day"),
        F.count("*").alias("lines"),
        F.count_if(is_blank_line()).alias("blank"),
        F.count_if(is_header_line()).alias("headers"),
    )
    trains = feed_rows.filter(F.col("numTreno").isNotNull())
    per_day = trains.groupBy("feed_day", "numTreno").agg(F.min(_order()).alias("first"))
    new_day = per_day.groupBy(F.col("first.poll_id").alias("poll_id")).agg(F.count("*").alias("new_trains_day"))
    overall = per_day.groupBy("numTreno").agg(F.min("first").alias("first"))
    new_any = overall.groupBy(F.col("first.poll_id").alias("poll_id")).agg(F.count("*").alias("new_trains"))
    return (
        per_poll.join(new_any, "poll_id", "left")
        .join(new_day, "poll_id", "left")
        .select(
            "poll_id",
            "polled_at",
            "feed_day",
            "lines",
            "blank",
            "headers",
            F.coalesce("new_trains", F.lit(0)).alias("new_trains"),
            F.coalesce("new_trains_day", F.lit(0)).alias("new_trains_day"),
        )
    )


def late_reported_runs(feed_rows: DataFrame) -> DataFrame:
    """Runs first listed in the export of a day later than their departure date."""
    rows = feed_rows.filter(F.col("numTreno").isNotNull()).withColumn(
        "dep_date", local_date("oraPart")
    ).filter(F.col("dep_date").isNotNull())
    first = first_rows(rows, ["numTreno", "dep_date"], ["feed_day", "polled_at"])
    return first.filter(F.col("feed_day") > F.col("dep_date")).select(
        "numTreno",
        "dep_date",
        F.col("feed_day").alias("first_feed_day"),
        F.col("polled_at").alias("first_polled_at"),
        F.datediff("feed_day", "dep_date").alias("days_late"),
    )


def distinct_trains_by_region(feed_rows: DataFrame, dimension: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and estimated distinct train numbers per origin region.

    HyperLogLog++ with relative standard deviation ``rsd``: 0.01 keeps a 5% error
    bound five deviations away, at about 16 KB of sketch per region.
    """
    rows = feed_rows.filter(F.col("numTreno").isNotNull() & ~is_header_line()).select("numTreno", "stazPart")
    with_region = attach_region(rows, dimension)
    return with_region.groupBy("regione").agg(
        F.count("*").alias("lines"), F.approx_count_distinct("numTreno", rsd).alias("trains")
    )
