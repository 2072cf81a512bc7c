"""Where saved models stand: a folder that training writes to and scoring reads from.

Each training run saves its model in a new version folder and then enters it in the
folder's list of versions.  The latest entry is the model in use, so it replaces the
earlier one in one step: a run that stops half-way leaves the earlier model in use, and
a scorer that is loading a version never has it changed underneath.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from delaycast.config import shared_dir


class Saved(Protocol):
    def save(self, path: str) -> None: ...


def model_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The default folder of model ``name`` trained on ``tables_dir``, the same for every job."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_dir(spark)
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/models/{name}-{source}"


_VERSIONS = "path string, saved_at timestamp, period date, trained_on string"


def publish_model(
    spark: SparkSession, model: Saved, folder: str, period: dt.date | None = None, trained_on: str | None = None
) -> str:
    """Save ``model`` as the new version in use of ``folder``; returns the version's path.

    ``period`` is the first day that the version is for, where each period has a model of its
    own.  ``trained_on`` is a mark of the data it was trained on (see ``sources.tables.table_mark``).
    """
    path = f"{folder}/version-{uuid.uuid4().hex[:12]}"
    model.save(path)
    entry = spark.range(1).select(
        F.lit(path).alias("path"), F.current_timestamp().alias("saved_at"),
        F.lit(period).cast("date").alias("period"), F.lit(trained_on).cast("string").alias("trained_on"),
    )
    entry.write.mode("append").parquet(f"{folder}/versions")
    return path


def latest_version(spark: SparkSession, folder: str, day: dt.date | None = None) -> Row | None:
    """The version in use of ``folder``: ``path``, ``saved_at``, ``period`` and ``trained_on``; None if there is none.

    With ``day``, the one of the latest period that had begun by then.
    """
    try:
        versions = spark.read.schema(_VERSIONS).parquet(f"{folder}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if day is not None:
        versions = versions.filter(F.col("period").isNull() | (F.col("period") <= F.lit(day)))
    return versions.orderBy(F.desc("period"), F.desc("saved_at"), F.desc("path")).first()


def latest_model(spark: SparkSession, folder: str, day: dt.date | None = None) -> str | None:
    """Path of the version in use of ``folder`` (see :func:`latest_version`); None if nothing was saved there."""
    version = latest_version(spark, folder, day)
    return version and version.path
