"""The clustering job: k-means over scaled run features.

Clustering rows are history lines with lenient integers and all five columns
present.  The job fits its own origin and destination indexes (never the
regression's), assembles train number, arrival delay, departure delay and the two
indexes, divides each by its sample deviation without centring, and fits k-means.
Indexes, scaler and k-means are saved together, so the saved model can assign raw
rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from delaycast.config import new_work_dir
from delaycast.operators.features import (
    CLUSTER_COLUMNS,
    CLUSTER_FEATURES,
    CLUSTER_LABELS,
    as_array,
    assembler,
    clustering_rows,
)
from delaycast.operators.indexing import index_col, label_index
from delaycast.operators.kmeans import cluster_figures, cluster_sizes, nearest_centre
from delaycast.sources.models import model_dir, publish_model
from delaycast.sources.tables import read_table

#: Centres used to check assignment, in scaled units and feature order.
FIXED_CENTRES = [[1.5, 0.2, 0.2, 0.5, 0.5], [1.5, 3.0, 3.0, 0.5, 0.5]]


def scaling_pipeline() -> Pipeline:
    """Indexes, assembler and scaler of the clustering features."""
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=CLUSTER_LABELS,
                outputCols=[index_col(c) for c in CLUSTER_LABELS],
                stringOrderType="frequencyDesc",
                handleInvalid="error",
            ),
            assembler(CLUSTER_FEATURES),
            StandardScaler(inputCol="features", outputCol="scaledFeatures", withStd=True, withMean=False),
        ]
    )


@dataclass
class ClusteringModel:
    pipeline: PipelineModel

    @property
    def kmeans(self) -> KMeansModel:
        return self.pipeline.stages[-1]

    @property
    def scaler(self) -> StandardScalerModel:
        return self.pipeline.stages[-2]

    def centres(self) -> list[list[float]]:
        return [[float(x) for x in c] for c in self.kmeans.clusterCenters()]

    def save(self, path: str) -> None:
        self.pipeline.save(path)

    @staticmethod
    def load(path: str) -> "ClusteringModel":
        return ClusteringModel(PipelineModel.load(path))


def fit_clustering(rows: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 100) -> ClusteringModel:
    """Fit indexes, scaler and k-means (k-means|| start, Euclidean) on ``rows``.

    The index and scaler fits each read the rows once and k-means once per
    iteration, so the five columns they use are persisted (memory, then disk) for
    the fit and released after.
    """
    kmeans = KMeans(featuresCol="scaledFeatures", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter)
    cached = rows.select(*CLUSTER_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=[*scaling_pipeline().getStages(), kmeans]).fit(cached)
    finally:
        cached.unpersist()
    return ClusteringModel(model)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering_rows(read_table(spark, tables_dir, "history_runs"))


def clustering_index_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering job's own origin and destination indexes."""
    return label_index(_rows(spark, tables_dir), CLUSTER_LABELS)


def feature_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of each clustering feature (the scaling divisor)."""
    rows = _rows(spark, tables_dir)
    indexer = scaling_pipeline().getStages()[0].fit(rows)
    indexed = indexer.transform(rows)
    stds = indexed.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in CLUSTER_FEATURES])
    entries = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"), F.col(c).alias("std"))
               for i, c in enumerate(CLUSTER_FEATURES)]
    return stds.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir)
    model = scaling_pipeline().fit(rows)
    return model.transform(rows).withColumn("_x", as_array("scaledFeatures"))


def kmeans_assign_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clustering row assigned to the nearer of two given centres."""
    scaled = _scaled(spark, tables_dir)
    values = [F.col("_x")[i] for i in range(len(CLUSTER_FEATURES))]
    return scaled.select("source_file", "line_no", nearest_centre(values, FIXED_CENTRES).alias("cluster"))


def cluster_sizes_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per cluster under the two given centres."""
    return cluster_sizes(kmeans_assign_fixed(spark, tables_dir))


def _centres_frame(spark: SparkSession, model: ClusteringModel) -> DataFrame:
    return spark.createDataFrame(list(enumerate(model.centres())), "cluster int, centre array<double>")


def _squared_distance_to_own_centre(centres: list[list[float]]) -> F.Column:
    """Squared Euclidean distance of a row's scaled features to its cluster's centre."""
    expr = F.lit(None).cast("double")
    for i, centre in reversed(list(enumerate(centres))):
        d = sum(((F.col("_x")[j] - F.lit(v)) * (F.col("_x")[j] - F.lit(v)) for j, v in enumerate(centre)), F.lit(0.0))
        expr = F.when(F.col("cluster") == i, d).otherwise(expr)
    return expr


def _fit_report(spark: SparkSession, tables_dir: str, save: bool) -> DataFrame:
    rows = _rows(spark, tables_dir)
    model = fit_clustering(rows)
    path = None
    if save:
        path = publish_model(spark, model, model_dir(spark, tables_dir, "clustering-model"))
    assigned = model.pipeline.transform(rows).withColumn("_x", as_array("scaledFeatures"))
    sizes = assigned.groupBy("cluster").agg(
        F.count("*").alias("count"), F.sum(_squared_distance_to_own_centre(model.centres())).alias("cost")
    )
    report = _centres_frame(spark, model).join(sizes, "cluster", "left")
    report = report.select(
        "cluster", F.coalesce("count", F.lit(0)).alias("size"), F.coalesce("cost", F.lit(0.0)).alias("cost"), "centre"
    )
    return report.withColumn("model_path", F.lit(path)) if save else report


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted k-means: per cluster its size, within-cluster sum of squared
    distances (``cost``) and centre, in scaled units."""
    return _fit_report(spark, tables_dir, save=False)


def run_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole clustering job: fit, save, and report sizes and centres."""
    return _fit_report(spark, tables_dir, save=True)


def cluster_count_comparison(spark: SparkSession, tables_dir: str, counts: range = range(2, 9)) -> DataFrame:
    """Fit the clustering with each number of clusters and report how tight and well apart they are.

    One row per number and cluster; see :func:`delaycast.operators.kmeans.cluster_figures`.
    """
    points = _scaled(spark, tables_dir).select("scaledFeatures", F.col("_x").alias("point")).persist(StorageLevel.MEMORY_AND_DISK)
    report = []
    try:
        for k in counts:
            model = KMeans(featuresCol="scaledFeatures", k=k, seed=1, maxIter=100).fit(points)
            figures = cluster_figures(points, [[float(x) for x in c] for c in model.clusterCenters()])
            report += [(k, *x) for x in figures.collect()]  # a row for each cluster
    finally:
        points.unpersist()
    return spark.createDataFrame(report, "k int, cluster int, size bigint, cost double, silhouette double, centre array<double>")


def kmeans_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted centres, one row per cluster and feature, in scaled units."""
    model = fit_clustering(_rows(spark, tables_dir))
    rows = [(c, i, CLUSTER_FEATURES[i], v) for c, centre in enumerate(model.centres()) for i, v in enumerate(centre)]
    return spark.createDataFrame(rows, "cluster int, position int, feature string, value double")


def clustering_model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the whole clustering model, load it, and compare centres and clusters."""
    rows = _rows(spark, tables_dir)
    model = fit_clustering(rows)
    path = new_work_dir(spark, "clustering-model")
    model.save(path)
    loaded = ClusteringModel.load(path)
    first = model.pipeline.transform(rows).select(*rows.columns, F.col("cluster").alias("_fitted_cluster"))
    both = loaded.pipeline.transform(first)
    centres_equal = model.centres() == loaded.centres()
    return both.agg(
        F.count("*").alias("rows_assigned"),
        F.count_if(~F.col("cluster").eqNullSafe(F.col("_fitted_cluster"))).alias("mismatches"),
    ).withColumn("centres_equal", F.lit(centres_equal))
