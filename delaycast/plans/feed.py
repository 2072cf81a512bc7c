"""Jobs over the feed snapshots and the region map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.config import LOCAL_ZONE, new_work_dir
from delaycast.functions.times import local_text_to_utc_iso
from delaycast.operators import dedup, feed_quality, regions
from delaycast.operators.runs import runs_on_both_sides
from delaycast.sources.feed import snapshot_lines
from delaycast.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_rows")


def _dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_dimension(read_table(spark, tables_dir, "station_regions"))


def feed_snapshot_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot lines as text, empty fields as ``""``, blank lines dropped."""
    return snapshot_lines(_feed(spark, tables_dir))


def first_row_per_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line where each train-number text was first seen."""
    return dedup.first_row_per_train(_feed(spark, tables_dir))


def _times_to_utc(spark: SparkSession, tables_dir: str, zone: str | None) -> DataFrame:
    return _feed(spark, tables_dir).select(
        "poll_id",
        "line_no",
        local_text_to_utc_iso("oraPart", zone).alias("dep_utc"),
        local_text_to_utc_iso("oraArr", zone).alias("arr_utc"),
    )


def feed_time_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival as UTC ISO text, fixed two-hour offset."""
    return _times_to_utc(spark, tables_dir, None)


def feed_time_to_utc_zoned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival as UTC ISO text, read in the local zone."""
    return _times_to_utc(spark, tables_dir, LOCAL_ZONE)


def attach_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot line with its origin's region."""
    lines = _feed(spark, tables_dir).select("poll_id", "line_no", "stazPart")
    return regions.attach_region(lines, _dimension(spark, tables_dir))


def unmatched_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origins missing from the region map, by frequency."""
    return regions.unmatched_origins(_feed(spark, tables_dir), _dimension(spark, tables_dir))


def station_name_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each origin that the region map does not know, the known station with the nearest spelling."""
    unknown = regions.unmatched_origins(_feed(spark, tables_dir), _dimension(spark, tables_dir)).select("stazPart", "line_count")
    near = regions.nearest_stations(unknown.select(F.col("stazPart").alias("name")), read_table(spark, tables_dir, "station_regions"))
    return unknown.join(near, unknown["stazPart"] == near["name"]).select(
        "stazPart", "station", "distance", F.col("region").alias("regione"), "line_count"
    )


def feed_topic_reconciliation(spark: SparkSession, tables_dir: str, missing_dir: str | None = None) -> DataFrame:
    """Per departure day (UTC), the runs in the feed and on the topic, and those on one side only.

    The runs that the topic lacks are written to ``missing_dir`` (a new folder, if not given).
    """
    seen = new_work_dir(spark, "compared-runs")
    runs_on_both_sides(_feed(spark, tables_dir), read_table(spark, tables_dir, "topic_messages")).write.parquet(seen)
    runs = spark.read.parquet(seen)
    missing = runs.filter("in_feed and not on_topic").select("numTreno", F.timestamp_millis("departed").alias("departed"))
    missing.write.parquet(missing_dir or new_work_dir(spark, "missing-runs"))
    return runs.groupBy(F.date_from_unix_date(F.floor(F.col("departed") / 86_400_000).cast("int")).alias("dep_day")).agg(
        F.count_if("in_feed").alias("feed_runs"),
        F.count_if("on_topic").alias("topic_runs"),
        F.count_if(F.expr("in_feed and not on_topic")).alias("missing"),
        F.count_if(F.expr("on_topic and not in_feed")).alias("unexpected"),
    )


def region_map_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-map entries that are spelling variants of one another."""
    station_regions = read_table(spark, tables_dir, "station_regions")
    regions.region_dimension(station_regions)
    return regions.spelling_variants(station_regions)


def feed_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose arrival delay changed within one export day."""
    return feed_quality.feed_corrections(_feed(spark, tables_dir))


def feed_snapshot_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: lines, blank and header lines, new train numbers."""
    return feed_quality.snapshot_growth(_feed(spark, tables_dir))


def late_reported_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs first listed in a later day's export than their departure date."""
    return feed_quality.late_reported_runs(_feed(spark, tables_dir))


def distinct_trains_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and approximate distinct train numbers per origin region."""
    return feed_quality.distinct_trains_by_region(_feed(spark, tables_dir), _dimension(spark, tables_dir))


