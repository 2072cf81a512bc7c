"""Jobs over the combined history export: reads, training steps and reports."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from delaycast.config import new_work_dir
from delaycast.functions.numbers import lenient_int
from delaycast.functions.times import local_epoch_seconds
from delaycast.operators import history_stats
from delaycast.operators.features import REGRESSION_FEATURES, REGRESSION_LABELS, as_array, assembler, training_rows
from delaycast.operators.indexing import apply_index, fit_indexer, index_col, label_index
from delaycast.operators.recent_delays import add_recent_delay
from delaycast.operators.regions import region_dimension
from delaycast.operators.split import keyed_split, random_split
from delaycast.plans.training import (
    DELAY_MODEL,
    DelayModel,
    fit_delay_model,
    regression,
    score_training_rows,
    terms_frame,
    train_delay_model,
    training_report,
)
from delaycast.sources.history import history_inferred, history_lines, history_typed, read_history_lines
from delaycast.sources.models import model_dir, publish_model
from delaycast.sources.tables import read_table, table_mark


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "history_runs")


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_rows(history_typed(_runs(spark, tables_dir)))


def history_read_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History lines with strict integer train numbers and delays."""
    return history_typed(_runs(spark, tables_dir))


def history_read_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History lines with column types inferred from the data."""
    return history_inferred(_runs(spark, tables_dir))


def lenient_int_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train numbers and delays of the history as lenient integers."""
    return history_lines(_runs(spark, tables_dir)).select(
        "source_file",
        "line_no",
        *[lenient_int(c).alias(c) for c in ("numTreno", "ritardoPart", "ritardoArr")],
    )


def drop_incomplete_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed history rows with all six training columns present."""
    return _training(spark, tables_dir)


def station_index_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label indexes of origin, destination and class over the training rows.

    The fitted index model (three label lists) is saved and takes the place of the earlier one.
    """
    rows = _training(spark, tables_dir)
    publish_model(spark, fit_indexer(rows, REGRESSION_LABELS), model_dir(spark, tables_dir, "label-indexes"))
    return label_index(rows, REGRESSION_LABELS)


def _indexed_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _training(spark, tables_dir)
    model = fit_indexer(rows, REGRESSION_LABELS)
    return apply_index(model, rows, "error")


def index_apply_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with their label indexes; an unknown label fails the job."""
    return _indexed_training(spark, tables_dir).select(
        "source_file", "line_no", *[index_col(c) for c in REGRESSION_LABELS]
    )


def feature_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows as the five-number feature vector and the label."""
    vectors = assembler(REGRESSION_FEATURES).transform(_indexed_training(spark, tables_dir))
    return vectors.select("source_file", "line_no", as_array("features").alias("features"), F.col("ritardoArr").alias("label"))


def train_test_split_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows split 80/20 by a hash of their file position."""
    return keyed_split(_training(spark, tables_dir)).select("source_file", "line_no", "bucket", "split")


def train_test_split_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows split at random, 0.8/0.2, seed 1234."""
    return random_split(_training(spark, tables_dir)).select("source_file", "line_no", "split")


def _save(spark: SparkSession, model: DelayModel, tables_dir: str, models: str | None = None) -> None:
    """Save the delay model as the one in use, with a mark of the history that it was trained on."""
    folder = models or model_dir(spark, tables_dir, DELAY_MODEL)
    publish_model(spark, model, folder, trained_on=table_mark(spark, tables_dir, "history_runs"))


def delay_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of the delay model fitted on the train split."""
    run = train_delay_model(_runs(spark, tables_dir))
    _save(spark, run.model, tables_dir)
    return terms_frame(spark, run.model)


def delay_model_training(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """The training job: fit, save, and report row counts and RMSE.

    The model is saved in the folder ``models`` (a fixed one of the data folder, if not
    given), where the scoring jobs take the latest one.
    """
    run = train_delay_model(_runs(spark, tables_dir))
    _save(spark, run.model, tables_dir, models)
    return training_report(run)


def delay_model_training_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training job with a seeded random 80/20 split (seed 1234) instead of the
    keyed one: fit, save, and report row counts and RMSE."""
    run = train_delay_model(_runs(spark, tables_dir), split="random")
    publish_model(spark, run.model, model_dir(spark, tables_dir, "delay-model-random"))
    return training_report(run)


def train_from_csv(spark: SparkSession, paths: str | list[str], models: str) -> DataFrame:
    """Train the delay model on export files in CSV, and save it in the folder ``models``.

    The files carry no line numbers, so the split goes by train: numbers divisible by 5
    are held out.  Returns ``name`` and ``value`` of the model's terms, the rows of each
    side and the root mean squared error on each.
    """
    rows = training_rows(history_typed(read_history_lines(spark, paths)))
    held_out = F.col("numTreno") % 5 == 0
    run = fit_delay_model(rows.withColumn("split", F.when(held_out, F.lit("test")).otherwise(F.lit("train"))))
    publish_model(spark, run.model, models)
    report = training_report(run).first()
    figures = {"train_rows": report.train_rows, "test_rows": report.test_rows, "train_rmse": report.train_rmse, "test_rmse": report.rmse}
    values = [*run.model.terms(), *((name, None if x is None else float(x)) for name, x in figures.items())]
    return spark.createDataFrame(values, "name string, value double")


#: Penalties that tuning compares: strength, and the share of it that is absolute rather than squared.
REG_PARAMS, ELASTIC_NETS = (0.01, 0.1, 1.0), (0.0, 0.5, 1.0)
#: Parts that the training rows are cut into for cross-validation.
FOLDS = 4


def _errors(models: list[LinearRegressionModel], rows: DataFrame) -> list[float]:
    """Root mean squared error of each model over the rows, in one pass."""
    scored = rows
    for i, model in enumerate(models):
        scored = model.copy().setPredictionCol(f"p{i}").transform(scored)
    errors = [F.col("ritardoArr") - F.col(f"p{i}") for i in range(len(models))]
    return list(scored.agg(*(F.sqrt(F.avg(e * e)) for e in errors)).first())


def delay_model_tuning(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Compare penalties of the delay regression by cross-validation, and save the best model.

    Each pair is fitted on all but one of four folds of the train split and judged on that
    one (``cv_rmse`` is the mean error), then fitted on the whole split and judged on the held-out
    rows (``test_rmse``).  The model with the lowest ``cv_rmse`` is saved in ``models`` (a new
    folder, if not given).
    """
    rows = keyed_split(_training(spark, tables_dir))
    indexer, vec = fit_indexer(rows, REGRESSION_LABELS), assembler(REGRESSION_FEATURES)
    vectors = vec.transform(indexer.transform(rows)).select("features", "ritardoArr", "split", (F.col("bucket") % FOLDS).alias("fold"))
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    pairs = [(reg, net) for reg in REG_PARAMS for net in ELASTIC_NETS]
    estimator = regression()
    grid = [{estimator.regParam: reg, estimator.elasticNetParam: net} for reg, net in pairs]
    train, test = (vectors.filter(F.col("split") == x) for x in ("train", "test"))
    try:
        folds = [
            _errors(estimator.fit(train.filter(F.col("fold") != k), grid), train.filter(F.col("fold") == k)) for k in range(FOLDS)
        ]
        fitted = estimator.fit(train, grid)
        tested = _errors(fitted, test)
    finally:
        vectors.unpersist()
    report = [(*pair, sum(x) / FOLDS, error) for pair, x, error in zip(pairs, zip(*folds), tested)]
    best = min(range(len(pairs)), key=lambda i: report[i][2])
    publish_model(spark, DelayModel(PipelineModel(stages=[indexer, vec, fitted[best]])), models or new_work_dir(spark, "tuned-model"))
    return spark.createDataFrame(report, "reg_param double, elastic_net_param double, cv_rmse double, test_rmse double")


def delay_model_recent_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the delay model predict better if it knows how late trains have just reached the origin?

    One row for the model as it is (``base``) and one for a model with that mean delay as a
    sixth feature (``recent``), both fitted and judged on the same rows, with their errors.
    """
    rows = keyed_split(training_rows(history_typed(_runs(spark, tables_dir)), "oraPart", "oraArr"))
    indexed = fit_indexer(rows, REGRESSION_LABELS).transform(rows)
    timed = indexed.withColumns({"departure": local_epoch_seconds("oraPart"), "due": local_epoch_seconds("oraArr")})
    known = add_recent_delay(timed.filter("departure is not null")).select(
        *REGRESSION_FEATURES, "recent", "recent_trains", "ritardoArr", "split"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    is_train, report = F.col("split") == "train", []
    square = F.pow(F.col("ritardoArr") - F.col("prediction"), 2)
    try:
        for name, features in (("base", REGRESSION_FEATURES), ("recent", [*REGRESSION_FEATURES, "recent"])):
            vectors = assembler(features).transform(known)
            model = regression().fit(vectors.filter(is_train))
            figures = model.transform(vectors).agg(
                F.count("*"), F.count_if(F.col("recent_trains") > 0),
                F.sqrt(F.avg(F.when(is_train, square))), F.sqrt(F.avg(F.when(~is_train, square))),
            ).first()
            report.append((name, *figures, float(model.coefficients[-1]) if name == "recent" else None))
    finally:
        known.unpersist()
    return spark.createDataFrame(
        report, "model string, rows long, informed_rows long, train_rmse double, test_rmse double, recent_coef double"
    )


def delay_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction for every training row, with its split."""
    run = train_delay_model(_runs(spark, tables_dir))
    return score_training_rows(run).select("source_file", "line_no", "split", "ritardoArr", "prediction")


def preview_predictions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` held-out rows by file position, with features and prediction."""
    run = train_delay_model(_runs(spark, tables_dir))
    test = score_training_rows(run).filter(F.col("split") == "test")
    return test.orderBy("source_file", "line_no").limit(n).select(
        "source_file", "line_no", "ritardoArr", as_array("features").alias("features"), "prediction"
    )


def model_save_load_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the model, load it back and compare every training row's scores."""
    run = train_delay_model(_runs(spark, tables_dir))
    path = new_work_dir(spark, "delay-model")
    run.model.save(path)
    loaded = DelayModel.load(path)
    outputs = [*[index_col(c) for c in REGRESSION_LABELS], "prediction"]
    first = run.model.pipeline.transform(run.rows)
    first = first.select(*run.rows.columns, *[F.col(c).alias(f"_fitted_{c}") for c in outputs])
    both = loaded.pipeline.transform(first)
    differs = F.lit(False)
    for c in outputs:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_fitted_{c}"))
    terms_equal = run.model.terms() == loaded.terms()
    return both.agg(F.count("*").alias("rows_scored"), F.count_if(differs).alias("mismatches")).withColumn(
        "terms_equal", F.lit(terms_equal)
    )


def station_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct station text of the history."""
    return history_stats.station_vocabulary(history_lines(_runs(spark, tables_dir)))


def station_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin: runs, mean and worst delays, distinct trains."""
    return history_stats.station_delay_profile(_training(spark, tables_dir))


def worst_trains_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service day, the ten most delayed runs."""
    return history_stats.worst_runs_per_day(history_typed(_runs(spark, tables_dir)))


def delay_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per service class."""
    return history_stats.delay_percentiles(history_typed(_runs(spark, tables_dir)))


def region_delay_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin region and day: runs, mean and worst arrival delay."""
    dim = region_dimension(read_table(spark, tables_dir, "station_regions"))
    return history_stats.region_delay_daily(history_typed(_runs(spark, tables_dir)), dim)
