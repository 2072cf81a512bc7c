"""Reports on the history export: vocabulary, station profiles, worst runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaycast.functions.times import local_date
from delaycast.operators.regions import attach_region


def station_vocabulary(lines: DataFrame) -> DataFrame:
    """Every distinct origin or destination text, unnormalised (header lines excluded)."""
    names = lines.select(F.explode(F.array("stazPart", "stazArr")).alias("station"))
    return names.filter(F.col("station").isNotNull()).distinct()


def station_delay_profile(training_rows: DataFrame) -> DataFrame:
    """Per origin: runs, mean departure and arrival delay, worst arrival, trains.

    The distinct train count is planned as two aggregations (by station and train,
    then by station), so the hub's rows are spread over many tasks.
    """
    return training_rows.groupBy("stazPart").agg(
        F.count("*").alias("runs"),
        F.avg("ritardoPart").alias("avg_dep"),
        F.avg("ritardoArr").alias("avg_arr"),
        F.max("ritardoArr").alias("max_arr"),
        F.count_distinct("numTreno").alias("trains"),
    )


def worst_runs_per_day(typed: DataFrame, k: int = 10) -> DataFrame:
    """Per service day, the ``k`` runs with the largest arrival delay.

    Lines repeated in the input (same file and line) count once.  The ordering ends
    with file and line, so only copies of one line tie; ``dense_rank`` then equals
    the rank after removing copies, and no separate de-duplication shuffle is
    needed.  A rank filter over a window lets Spark keep the top rows per day in
    each task before the shuffle, so a busy day moves at most ``k`` rows per task.
    """
    rows = typed.filter(F.col("ritardoArr").isNotNull() & F.col("numTreno").isNotNull()).withColumn(
        "day", local_date("oraPart")
    ).filter(F.col("day").isNotNull())
    w = Window.partitionBy("day").orderBy(
        F.col("ritardoArr").desc(),
        F.col("numTreno").asc(),
        F.col("stazPart").asc_nulls_last(),
        F.col("source_file").asc(),
        F.col("line_no").asc(),
    )
    ranked = rows.withColumn("rank", F.dense_rank().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "day", "rank", "numTreno", "stazPart", "stazArr", "ritardoArr", "source_file", "line_no"
    ).dropDuplicates(["day", "rank"])


def delay_percentiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per class.

    ``percentile_approx`` keeps a mergeable sketch per class (rank error about
    ``1/accuracy`` of the rows), combined across tasks without sorting a class.
    """
    rows = typed.filter(F.col("categoria").isNotNull() & F.col("ritardoArr").isNotNull())
    q = F.percentile_approx("ritardoArr", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("categoria")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "categoria",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def region_delay_daily(typed: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per origin region and service day: runs, mean and worst arrival delay."""
    rows = (
        typed.filter(F.col("ritardoArr").isNotNull())
        .withColumn("day", local_date("oraPart"))
        .filter(F.col("day").isNotNull())
        .select("stazPart", "day", "ritardoArr")
    )
    return (
        attach_region(rows, dimension)
        .groupBy("regione", "day")
        .agg(F.count("*").alias("runs"), F.avg("ritardoArr").alias("avg_arr"), F.max("ritardoArr").alias("max_arr"))
    )
