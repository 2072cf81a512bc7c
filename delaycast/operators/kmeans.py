"""Assignment of rows to given centres, in the units of the scaled features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaled(columns: list[str], stds: list[float]) -> list[Column]:
    """Each column divided by its deviation, 0 where the deviation is 0 (no centring)."""
    return [F.col(c) / F.lit(s) if s else F.lit(0.0) for c, s in zip(columns, stds)]


def nearest_centre(values: list[Column], centres: list[list[float]]) -> Column:
    """Id of the centre nearest in Euclidean distance; an exact tie goes to the lower id."""
    dists = []
    for i, centre in enumerate(centres):
        d = sum(((v - F.lit(float(x))) * (v - F.lit(float(x))) for v, x in zip(values, centre)), F.lit(0.0))
        dists.append(F.struct(d.alias("d"), F.lit(i).alias("id")))
    return F.array_min(F.array(*dists)).getField("id")


def cluster_sizes(assigned: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Rows per cluster id."""
    return assigned.groupBy(cluster_col).agg(F.count("*").alias("count"))


def _squared_distance(values: list[Column], to: list[float]) -> Column:
    return sum(((v - F.lit(x)) * (v - F.lit(x)) for v, x in zip(values, to)), F.lit(0.0))


def cluster_figures(rows: DataFrame, centres: list[list[float]], point: str = "point") -> DataFrame:
    """How tight and how well apart clusters are, one row per centre.

    ``point`` is an array of coordinates; each point belongs to its nearest centre.  Columns:
    ``cluster``, ``size``, ``cost`` (sum of squared distances to the centre), ``silhouette`` (by mean
    squared distances; null without points) and ``centre``.

    A point's mean squared distance to a cluster follows from the cluster's mean and spread, so
    no two points are compared: one pass sums up the clusters, and a second one the silhouettes.
    """
    values = [F.col(point)[i] for i in range(len(centres[0]))]
    placed = rows.select(*(v.alias(f"x{i}") for i, v in enumerate(values)), nearest_centre(values, centres).alias("cluster"))
    values = [F.col(f"x{i}") for i in range(len(values))]
    sums = placed.groupBy("cluster").agg(F.count("*").alias("size"), F.avg(_squared_distance(values, [0.0] * len(values))), *map(F.avg, values))
    known = {x[0]: x[1:] for x in sums.collect()}  # a row for each cluster

    to_cluster, to_others = [], []
    for i in range(len(centres)):
        size, square, *mean = known.get(i, (0, 0.0, *centres[i]))
        distance = _squared_distance(values, mean) + F.lit(max(0.0, square - sum(m * m for m in mean)))
        to_cluster.append(distance if size else F.lit(None).cast("double"))
        to_others.append(F.lit(size / (size - 1) if size > 1 else 0.0))  # the point itself is not one of the others
    measured = placed.select(
        "cluster",
        F.array(*to_cluster).alias("far"),
        F.element_at(F.array(*(_squared_distance(values, c) for c in centres)), F.col("cluster") + 1).alias("cost"),
        F.element_at(F.array(*to_others), F.col("cluster") + 1).alias("others"),
    )
    apart = measured.select(
        "cluster", "cost", "others", (F.element_at("far", F.col("cluster") + 1) * F.col("others")).alias("a"),
        F.array_min(F.filter("far", lambda x, i: x.isNotNull() & (i != F.col("cluster")))).alias("b"),
    )
    larger = F.greatest("a", "b")
    silhouette = F.when((F.col("others") == 0) | (larger == 0) | F.col("b").isNull(), 0.0).otherwise((F.col("b") - F.col("a")) / larger)
    found = apart.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("cost").alias("cost"), F.avg(silhouette).alias("silhouette"))
    every = rows.sparkSession.createDataFrame(list(enumerate(centres)), "cluster int, centre array<double>")
    return every.join(found, "cluster", "left").select(
        "cluster", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("cost", F.lit(0.0)).alias("cost"), "silhouette", "centre"
    )
