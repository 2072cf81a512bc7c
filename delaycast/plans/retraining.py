"""Training on what the feed has brought since the history export: new history and new models."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.config import new_work_dir
from delaycast.operators.features import TRAINING_COLUMNS, training_rows
from delaycast.operators.runs import RUN_KEY, latest_runs, typed_state, weekly_states
from delaycast.plans.reports import error_figures, valid_arrival
from delaycast.plans.scoring import score_records
from delaycast.plans.training import DelayModel, fit_delay_model
from delaycast.schemas import FEED_FIELDS
from delaycast.sources.history import history_typed
from delaycast.sources.models import publish_model
from delaycast.sources.run_history import RunHistory
from delaycast.sources.tables import read_table


def history_from_feed(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """Merge the feed's runs into the stored ``history`` (a new one, if not given) and return it.

    Each run stands there once, in the last state that any snapshot reported, with the
    number of snapshots that list it.  A second run over the same feed adds nothing.
    """
    store = RunHistory(spark, history or new_work_dir(spark, "run-history"))
    store.merge(read_table(spark, tables_dir, "feed_rows"))
    return store.read().select(*FEED_FIELDS, F.size("polls").cast("bigint").alias("snapshots"))


def history_rows(history_runs: DataFrame) -> DataFrame:
    """Training rows of the old history."""
    return training_rows(history_typed(history_runs)).select(*TRAINING_COLUMNS)


def rows_known_by(history_runs: DataFrame, feed_rows: DataFrame, moment: int | None) -> DataFrame:
    """Training rows of the old history and of the runs that the feed had reported before ``moment``.

    ``moment`` is in microseconds since 1970, UTC.  Without one: of the old history alone.
    """
    rows = history_rows(history_runs)
    if moment is None:
        return rows
    return rows.unionByName(training_rows(latest_runs(feed_rows.filter(F.col("polled_at") < F.timestamp_micros(F.lit(moment))))))


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so that later passes start from these files."""
    path = new_work_dir(rows.sparkSession, "training-rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fit_on_all(rows: DataFrame) -> DelayModel:
    """The delay model fitted on all of the rows, without holding any out."""
    return fit_delay_model(rows.withColumn("split", F.lit("train"))).model


def delay_model_refresh(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Retrain the delay model on history and feed, put it in the old one's place, and compare both.

    The new model knows the runs reported before the topic's first message.  Both are saved
    in the folder ``models`` (a new one, if not given), the new one last, so that scoring jobs take it
    up.  As loaded from there, they score the whole topic: one row per model with its error.
    """
    history, feed, topic = (read_table(spark, tables_dir, t) for t in ("history_runs", "feed_rows", "topic_messages"))
    folder = models or new_work_dir(spark, "refreshed-model")
    start = topic.agg(F.unix_micros(F.min("timestamp"))).first()[0]
    reports = []
    for name, moment in (("old", None), ("new", start)):
        rows = stored(rows_known_by(history, feed, moment))
        model = DelayModel.load(publish_model(spark, fit_on_all(rows), folder))
        live = score_records(topic, model).filter(valid_arrival()).agg(F.count("*").alias("live_rows"), *error_figures())
        reports.append(live.select(F.lit(name).alias("model"), F.lit(rows.count()).alias("train_rows"), "live_rows", "rmse", "mae", "bias"))
    return reports[0].unionByName(reports[1])


@dataclass
class WeeklyRows:
    """Training rows for models of several weeks; history and feed are read once for all of them."""

    history: DataFrame  # training rows of the old history
    states: DataFrame  # of the feed's runs (see ``weekly_states``)

    @staticmethod
    def prepare(history_runs: DataFrame, feed_rows: DataFrame) -> WeeklyRows:
        return WeeklyRows(stored(history_rows(history_runs)), stored(weekly_states(feed_rows, TRAINING_COLUMNS)))

    def known_by(self, week: dt.date) -> DataFrame:
        """Rows of the old history and of all runs that were reported before Monday ``week``, 00:00 UTC."""
        known = self.states.filter(F.col("week") < F.lit(week)).groupBy(*RUN_KEY).agg(F.max_by("state", "seen").alias("state"))
        return self.history.unionByName(training_rows(typed_state(known, TRAINING_COLUMNS)))


def train_weekly_model(spark: SparkSession, rows: WeeklyRows, week: dt.date, models: str) -> str:
    """Train the model of the week that begins on Monday ``week`` and save it as a version of its own.

    It knows all runs that were reported before that Monday, 00:00 UTC.
    """
    return publish_model(spark, fit_on_all(stored(rows.known_by(week))), models, period=week)
