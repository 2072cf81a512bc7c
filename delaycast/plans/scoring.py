"""Scoring: topic messages to predicted arrival delays and index documents.

One transform serves batch and stream: decode, keep messages with the nine
required fields, convert numbers leniently, index with the saved labels (unseen
labels get the next free index), assemble (dropping a null or NaN feature) and
predict.  Every step is a narrow projection or filter in the JVM: the scoring path
has no shuffle and no Python function.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.config import new_work_dir
from delaycast.operators.features import as_array
from delaycast.operators.indexing import index_col
from delaycast.operators.messages import (
    drop_incomplete_messages,
    duplicate_runs,
    message_numbers,
    quarantine_reasons,
)
from delaycast.plans.training import DELAY_MODEL, DelayModel, train_delay_model
from delaycast.schemas import SCORED_FIELDS
from delaycast.sources.models import latest_version, model_dir, publish_model
from delaycast.sources.sinks import read_index_bulk, write_index_bulk
from delaycast.sources.tables import read_table, table_mark
from delaycast.sources.topic import decode_topic

_log = logging.getLogger(__name__)

POSITION = ("partition", "offset")

#: Types of a scored document's fields, for reading documents back.
DOC_SCHEMA = T.StructType(
    [
        T.StructField(f, T.DoubleType() if f in ("numTreno", "ritardoPart", "ritardoArr", "prediction") else T.StringType())
        for f in SCORED_FIELDS
    ]
)


def scoring_stages(model: DelayModel):
    """The model's stages switched to live use: ``keep`` unseen labels, ``skip``
    rows with a null or NaN feature."""
    indexer, vec, lr = model.pipeline.stages
    return indexer.copy().setHandleInvalid("keep"), vec.copy().setHandleInvalid("skip"), lr


def featurise(records: DataFrame, model: DelayModel, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Decoded, complete, converted and indexed messages with their feature vector."""
    indexer, vec, _ = scoring_stages(model)
    decoded = decode_topic(records, keep=keep)
    complete = drop_incomplete_messages(decoded, keep=keep)
    return vec.transform(indexer.transform(message_numbers(complete)))


def score_records(records: DataFrame, model: DelayModel, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Scored documents of topic records, with the record position columns first."""
    _, _, lr = scoring_stages(model)
    return lr.transform(featurise(records, model, keep)).select(*keep, *SCORED_FIELDS)


def trained_model(spark: SparkSession, tables_dir: str, models: str | None = None) -> DelayModel:
    """The latest model that training has saved in ``models`` (the data folder's own, if not given).

    If there is none yet, one is trained on the history and saved there first.  The data
    folder's own model is also trained again once the history's files have changed.  Both
    are logged; a model from ``models`` is used as it is.
    """
    folder = models or model_dir(spark, tables_dir, DELAY_MODEL)
    version = latest_version(spark, folder)
    if version and models:
        return DelayModel.load(version.path)
    history = table_mark(spark, tables_dir, "history_runs")
    if version and version.trained_on == history:
        return DelayModel.load(version.path)
    _log.warning("%s: training a delay model for %s", "the history has changed" if version else "no model is saved yet", tables_dir)
    model = train_delay_model(read_table(spark, tables_dir, "history_runs")).model
    return DelayModel.load(publish_model(spark, model, folder, trained_on=history))


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message decoded into the eleven declared text fields."""
    return decode_topic(_topic(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages with all nine required fields."""
    return drop_incomplete_messages(decode_topic(_topic(spark, tables_dir)))


def lenient_double_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of the complete messages as doubles."""
    nums = message_numbers(drop_incomplete_messages(decode_topic(_topic(spark, tables_dir))))
    return nums.select(
        *POSITION,
        F.col("numTreno").alias("num"),
        F.col("ritardoPart").alias("dep"),
        F.col("ritardoArr").alias("arr"),
    )


def index_apply_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label indexes of the complete messages under the history's labels."""
    model = trained_model(spark, tables_dir)
    indexer, _, _ = scoring_stages(model)
    complete = drop_incomplete_messages(decode_topic(_topic(spark, tables_dir)))
    cols = [index_col(c) for c in ("stazPart", "stazArr", "categoria")]
    return indexer.transform(complete).select(*POSITION, *cols)


def feature_assemble_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors of the scoreable messages and their arrival delay."""
    vectors = featurise(_topic(spark, tables_dir), trained_model(spark, tables_dir))
    return vectors.select(*POSITION, as_array("features").alias("features"), F.col("ritardoArr").alias("arr"))


def delay_scoring(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """The scoring job in batch: one document per scoreable message.

    The saved model is loaded (see :func:`trained_model`); the scored rows are written as a
    documents table and appended to the index from it, and the table is returned.
    """
    scored = score_records(_topic(spark, tables_dir), trained_model(spark, tables_dir, models))
    table = new_work_dir(spark, "documents")
    scored.write.parquet(table)
    documents = spark.read.parquet(table)
    write_index_bulk(documents.select(*SCORED_FIELDS), new_work_dir(spark, "index"))
    return documents


def malformed_messages_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message the scorer cannot use, with the first reason, written to its
    own table (which is returned)."""
    table = new_work_dir(spark, "quarantine")
    quarantine_reasons(_topic(spark, tables_dir)).write.parquet(table)
    return spark.read.parquet(table)


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the topic carries more than once."""
    return duplicate_runs(decode_topic(_topic(spark, tables_dir), keep=("partition", "offset", "timestamp")))


def latest_per_run(scored: DataFrame) -> DataFrame:
    """One document per run id (train text and departure text): the latest message.

    Latest is by broker time, then partition, then offset; ``max_by`` keeps the
    reduction partial in each task.
    """
    with_id = scored.withColumn("doc_id", F.concat_ws("|", "Id_treno", "oraPart"))
    cols = ["partition", "offset", *SCORED_FIELDS, "timestamp"]
    return (
        with_id.groupBy("doc_id")
        .agg(F.max_by(F.struct(*cols), F.struct("timestamp", "partition", "offset")).alias("d"))
        .select("doc_id", *[F.col("d").getField(c).alias(c) for c in cols])
    )


def index_sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the scored documents to the index without ids and read them back."""
    scored = score_records(_topic(spark, tables_dir), trained_model(spark, tables_dir)).select(*SCORED_FIELDS)
    path = new_work_dir(spark, "index")
    write_index_bulk(scored, path)
    return read_index_bulk(spark, path, DOC_SCHEMA).drop("doc_id")


def index_upsert_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one document per run id, newest message winning, and read them back."""
    scored = score_records(_topic(spark, tables_dir), trained_model(spark, tables_dir), keep=(*POSITION, "timestamp"))
    docs = latest_per_run(scored).withColumn("_version", F.unix_micros("timestamp")).drop("timestamp")
    path = new_work_dir(spark, "index")
    write_index_bulk(docs, path, id_col="doc_id", version_col="_version")
    schema = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *DOC_SCHEMA.fields])
    return read_index_bulk(spark, path, schema)

