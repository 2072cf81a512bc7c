"""Station-to-region lookup and checks of the region map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.config import DEFAULT_REGION
from delaycast.functions.text import normalise_station
from delaycast.schemas import is_header_line


class RegionMapError(ValueError):
    """The region map names a station more than once."""


def region_dimension(
    station_regions: DataFrame,
    station_col: str = "station",
    region_col: str = "region",
) -> DataFrame:
    """Validated lookup side ``(_dim_station, _dim_region)`` of the region map.

    One small aggregation checks the map: a station listed twice is an error.  Spark
    broadcasts the map if its size in bytes allows, and shuffles otherwise.
    """
    rows, stations, nulls = station_regions.agg(
        F.count("*"), F.count_distinct(station_col), F.count_if(F.col(station_col).isNull())
    ).first()
    if rows != stations + nulls or nulls > 1:
        raise RegionMapError(f"region map lists a station more than once ({rows} rows, {stations} stations)")
    return station_regions.select(
        F.col(station_col).alias("_dim_station"), F.col(region_col).alias("_dim_region")
    ).filter(F.col("_dim_station").isNotNull())


def attach_region(
    df: DataFrame,
    dimension: DataFrame,
    station_col: str = "stazPart",
    out_col: str = "regione",
    default: str = DEFAULT_REGION,
) -> DataFrame:
    """Add the region of ``station_col`` by exact text match, ``default`` on a miss.

    Case, spaces, accents and punctuation count; ``NONE`` and ``null`` are ordinary
    names.  The map has unique stations, so the row count never changes.
    """
    joined = df.join(dimension, df[station_col] == dimension["_dim_station"], "left")
    cols = [c for c in df.columns if c != out_col]
    return joined.select(*[df[c] for c in cols], F.coalesce(F.col("_dim_region"), F.lit(default)).alias(out_col))


def unmatched_origins(feed_rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Origins the map does not know, with their line count and distinct trains.

    The anti-join against the broadcast map runs before the aggregation, in the
    scan's tasks; the aggregation is then partial per task and split by train for
    the distinct count, so a busy origin is not held by a single task.
    """
    lines = feed_rows.filter(F.col("stazPart").isNotNull() & ~is_header_line())
    unknown = lines.join(dimension, lines["stazPart"] == dimension["_dim_station"], "left_anti")
    return unknown.groupBy("stazPart").agg(
        F.count("*").alias("line_count"), F.count_distinct("numTreno").alias("trains")
    )


def spelling_variants(station_regions: DataFrame) -> DataFrame:
    """Map entries whose names differ only by case, hyphens or white space."""
    norm = station_regions.select(normalise_station("station").alias("norm_station"), "station", "region")
    return (
        norm.groupBy("norm_station")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("region").alias("regions"),
            F.sort_array(F.collect_list("station")).alias("stations"),
        )
        .filter(F.col("entries") >= 2)
    )


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _grams(name: str, size: int) -> Column:
    """The distinct runs of ``size`` characters in a name, with ``size - 1`` marks at either end."""
    marks = F.lit("\u0000" * (size - 1))
    whole = F.concat(marks, F.col(name), marks)
    starts = F.sequence(F.lit(1), F.char_length(whole) - (size - 1))
    return F.when(F.char_length(whole) >= size, F.array_distinct(F.transform(starts, lambda i: F.substring(whole, i, F.lit(size)))))


def nearest_stations(names: DataFrame, station_regions: DataFrame) -> DataFrame:
    """For each name the station with the nearest spelling: ``name``, ``station``, ``distance`` and ``region``.

    ``names`` has distinct texts in ``name``.  The distance is the number of characters to insert, delete or
    replace, whatever the case of ASCII letters; of equally near stations the first by name counts.

    Only names that share a run of characters are compared.  One edit changes at most three
    runs of three, so a name without a shared run is at least a third of its length away:
    where a nearer station is found, it is the nearest.  The few names left are
    compared by runs of two characters, and then by single ones.
    """
    stations = station_regions.select("station", "region", F.translate("station", _UPPER, _LOWER).alias("spelt"))
    left = names.select("name", F.translate("name", _UPPER, _LOWER).alias("lower"))
    found = None
    # a station without a common character is as far as the longer name is long: the first of each length will do
    lengths = stations.groupBy(F.char_length("spelt").alias("size")).agg(F.min("station").alias("station")).collect()
    if not lengths:
        return names.sparkSession.createDataFrame([], "name string, station string, distance int, region string")
    for size in (3, 2, 1):
        ours = left.select("name", "lower", F.explode(_grams("lower", size)).alias("gram"))
        theirs = stations.select("station", "spelt", F.explode(_grams("spelt", size)).alias("gram"))
        pairs = ours.join(theirs, "gram").select("name", "lower", "station", "spelt").distinct()
        if size == 1:
            options = F.array(*(F.struct(F.greatest(F.char_length("lower"), F.lit(x.size)).alias("far"), F.lit(x.station).alias("station")) for x in lengths))
            strange = left.withColumn("station", F.array_min(options)["station"])
            pairs = pairs.unionByName(strange.join(stations.select("station", "spelt"), "station"))
        near = F.min(F.struct(F.levenshtein("lower", "spelt").alias("distance"), "station")).alias("near")
        best = pairs.groupBy("name", "lower").agg(near)
        sure = F.col("near.distance") * size < F.char_length("lower") + (size - 1)
        settled = best if size == 1 else best.filter(sure)
        found = settled if found is None else found.unionByName(settled)
        left = left.join(settled.select("name"), "name", "left_anti")
    result = found.select("name", "near.station", "near.distance")
    return result.join(stations.select("station", "region"), "station").select("name", "station", "distance", "region")
