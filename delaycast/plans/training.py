"""The delay model: elastic-net regression of arrival delay on five features.

Training reads the typed history, keeps rows with all six training columns,
fits one label index per text column on all of them (before the split), builds
the features, splits 80/20 by a hash of each row's file position and fits the
regression on the train rows.  The fitted indexes, the assembler and the
regression are kept together as one ``PipelineModel``, which the scoring job
loads; it switches the indexes to ``keep`` and the assembler to ``skip``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators.features import REGRESSION_FEATURES, REGRESSION_LABELS, assembler, training_rows
from delaycast.operators.indexing import fit_indexer
from delaycast.operators.split import keyed_split, random_split
from delaycast.sources.history import history_typed

#: Name under which the delay model is saved.
DELAY_MODEL = "delay-model"

#: Names of the model's terms, in coefficient order after the intercept.
TERMS = ["intercept", *REGRESSION_FEATURES]


@dataclass
class DelayModel:
    """Indexes, assembler and regression of the delay model."""

    pipeline: PipelineModel

    @property
    def regression(self) -> LinearRegressionModel:
        return self.pipeline.stages[-1]

    def terms(self) -> list[tuple[str, float]]:
        lr = self.regression
        return list(zip(TERMS, [float(lr.intercept), *[float(x) for x in lr.coefficients]]))

    def save(self, path: str) -> None:
        """Save all stages to ``path``, a new folder."""
        self.pipeline.save(path)

    @staticmethod
    def load(path: str) -> "DelayModel":
        return DelayModel(PipelineModel.load(path))


def regression(
    reg_param: float = 0.1, elastic_net: float = 0.5, max_iter: int = 100, tol: float = 1e-6, solver: str = "normal"
):
    """The elastic-net estimator: squared loss, intercept, standardised features.

    With five features the ``normal`` solver aggregates the normal equations in
    one distributed pass and solves the penalised problem on that 6x6 system;
    the iterative solver (``l-bfgs``) reads all rows on every iteration.  Both
    minimise the same objective.
    """
    return LinearRegression(
        solver=solver,
        featuresCol="features",
        labelCol="ritardoArr",
        predictionCol="prediction",
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        standardization=True,
        fitIntercept=True,
    )


def split_rows(rows: DataFrame, split: str = "keyed") -> DataFrame:
    """Training rows with a ``split`` column (``keyed`` hash or ``random`` draw)."""
    return keyed_split(rows) if split == "keyed" else random_split(rows)


@dataclass
class TrainingRun:
    """A fitted model and the split training rows it was fitted on."""

    model: DelayModel
    rows: DataFrame  # training rows with ``split``


def train_delay_model(history_runs: DataFrame, split: str = "keyed", **params) -> TrainingRun:
    """Fit the delay model on a table of history lines; see :func:`fit_delay_model`."""
    return fit_delay_model(split_rows(training_rows(history_typed(history_runs)), split), **params)


def fit_delay_model(rows: DataFrame, **params) -> TrainingRun:
    """Fit indexes on all training rows, then the regression on those whose ``split`` is ``train``.

    Fitting reads the training rows twice: once for the label counts, once for
    the regression's normal equations.  The iterative solver (``solver="l-bfgs"``)
    persists the rows itself for its passes.
    """
    indexer = fit_indexer(rows, REGRESSION_LABELS, handle_invalid="error")
    vec = assembler(REGRESSION_FEATURES)
    train = vec.transform(indexer.transform(rows.filter(F.col("split") == "train")))
    lr_model = regression(**params).fit(train.select("features", "ritardoArr"))
    return TrainingRun(DelayModel(PipelineModel(stages=[indexer, vec, lr_model])), rows)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from delaycast.sources.tables import read_table

    return read_table(spark, tables_dir, "history_runs")


def terms_frame(spark: SparkSession, model: DelayModel) -> DataFrame:
    """The model's intercept and coefficients, one row per term."""
    return spark.createDataFrame(model.terms(), "term string, value double")


def score_training_rows(run: TrainingRun) -> DataFrame:
    """Every training row (both splits) with its unrounded prediction."""
    return run.model.pipeline.transform(run.rows)


def training_report(run: TrainingRun) -> DataFrame:
    """Row counts per split, held-out RMSE and train RMSE, in one aggregation."""
    p = score_training_rows(run)
    sq = (F.col("ritardoArr") - F.col("prediction")) * (F.col("ritardoArr") - F.col("prediction"))
    is_train = F.col("split") == "train"
    return p.agg(
        F.count("*").alias("rows"),
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        F.sqrt(F.avg(F.when(~is_train, sq))).alias("rmse"),
        F.sqrt(F.avg(F.when(is_train, sq))).alias("train_rmse"),
    )
