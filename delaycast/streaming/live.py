"""The live system: snapshots in, predicted delays in the search index.

Two streams share a topic.  The first sends each train once (:mod:`delaycast.streaming.ingest`);
the second scores its messages with the saved delay model and writes them to the index.
Each has a checkpoint of its own and can stop at any time.  A batch that runs twice
sends or writes the same documents again, and the index keeps one per train.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from delaycast.plans.ingest import TRAIN_KEY, IngestBatch, publishable
from delaycast.plans.scoring import DOC_SCHEMA, POSITION, score_records
from delaycast.plans.training import DelayModel
from delaycast.schemas import SCORED_FIELDS
from delaycast.sources.models import latest_version
from delaycast.sources.sinks import es_sink_options, read_index_bulk, to_topic_records, write_index_bulk, write_index_es, write_topic_files
from delaycast.streaming.ledger import BatchTable
from delaycast.streaming.scoring import SCORED_SCHEMA

#: Id and version of a document in the index.
DOC_ID, VERSION = "doc_id", "version"

#: Writes a batch of documents with their ids and versions; the second argument is the batch's number.
IndexWriter = Callable[[DataFrame, int], None]


def publish_to_files(topic_dir: str) -> Callable[[DataFrame, int], None]:
    """Publish messages as record files, as a broker would take them: a batch that runs again sends again."""

    def publish(messages: DataFrame, batch_id: int) -> None:
        write_topic_files(to_topic_records(publishable(messages), F.col("value")), topic_dir)

    return publish


def sending_batch(spark: SparkSession, station_regions: DataFrame, state_dir: str, publish: Callable[[DataFrame, int], None], **options) -> IngestBatch:
    """Handler of the first stream: each train number's message goes out once, to ``publish``."""
    return IngestBatch(spark, station_regions, f"{state_dir}/sent", f"{state_dir}/seen", TRAIN_KEY, publish=publish, **options)


def index_files(index_dir: str) -> IndexWriter:
    """Write documents as bulk requests in files, a folder for each batch."""

    def write(docs: DataFrame, batch_id: int) -> None:
        write_index_bulk(docs, f"{index_dir}/batch_id={batch_id}", id_col=DOC_ID, version_col=VERSION, mode="overwrite")

    return write


def elasticsearch(index: str = "tap", **connection) -> IndexWriter:
    """Write documents with the Elasticsearch connector; ``connection`` as for :func:`es_sink_options`."""
    options = es_sink_options(id_col=DOC_ID, **connection)
    options |= {"es.mapping.exclude": f"{DOC_ID},{VERSION}", "es.write.operation": "index", "es.mapping.version": VERSION, "es.mapping.version.type": "external_gte"}

    def write(docs: DataFrame, batch_id: int) -> None:
        write_index_es(docs, index, options)

    return write


def latest_per_train(scored: DataFrame) -> DataFrame:
    """The latest document of each train in a batch, with its id and version in the index."""
    latest = F.max_by(F.struct(*SCORED_FIELDS), "timestamp").alias("doc")
    docs = scored.groupBy(F.col("Id_treno").alias(DOC_ID)).agg(latest, F.unix_micros(F.max("timestamp")).alias(VERSION))
    return docs.select(DOC_ID, VERSION, "doc.*")


def start_index_stream(
    records: DataFrame,
    model: DelayModel,
    write: IndexWriter,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Score topic records as they come and write their documents to the index, one per train."""
    scored = score_records(records, model, keep=("timestamp",))
    writer = scored.writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(lambda batch, batch_id: write(latest_per_train(batch), batch_id))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_live_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """The index as :func:`index_files` has filled it: one document per train."""
    others = [c for c in SCORED_FIELDS if c != "Id_treno"]
    return read_index_bulk(spark, f"{index_dir}/*", DOC_SCHEMA).select("Id_treno", *others)


class CurrentModelBatch:
    """``foreachBatch`` handler that scores each message with the model in use in its week.

    It looks in the folder ``models`` at every batch, so a model that training saves there is taken
    up without a restart.  What scored a batch is recorded with it; a batch that runs again
    uses the same models, whatever has been saved since.
    """

    def __init__(self, spark: SparkSession, models: str, output_dir: str):
        self.spark = spark
        self.models = models
        self.used = BatchTable(spark, f"{output_dir}/models", T.StructType.fromDDL("model_week date, path string"))
        schema = T.StructType([T.StructField("model_week", T.DateType()), *SCORED_SCHEMA.fields])
        self.table = BatchTable(spark, f"{output_dir}/documents", schema)
        self.loaded: dict[str, DelayModel] = {}

    def _chosen(self, weeks: list[dt.date], batch_id: int) -> dict[dt.date, str]:
        """Path of each week's model: as recorded, or the latest of its week or of the last week that has one."""
        recorded = {x.model_week: x.path for x in self.used.of_batch(batch_id).collect()}
        if recorded:
            return recorded
        found = {}
        for week in weeks:
            version = latest_version(self.spark, self.models, week)
            if version is None:
                raise LookupError(f"no delay model for the week of {week} in {self.models}")
            found[week] = version.path
        if found:
            self.used.write(self.spark.createDataFrame(list(found.items()), "model_week date, path string"), batch_id)
        return found

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_seconds("timestamp") / 86400).cast("int")
        monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday
        records = batch.withColumn("model_week", monday).persist()
        try:
            chosen = self._chosen(sorted(x[0] for x in records.select("model_week").distinct().collect()), batch_id)
            scored = self.spark.createDataFrame([], T.StructType(self.table.schema.fields[:-1]))
            for week, path in chosen.items():
                if path not in self.loaded:
                    self.loaded[path] = DelayModel.load(path)
                of_week = records.filter(F.col("model_week") == F.lit(week))
                scored = scored.unionByName(score_records(of_week, self.loaded[path], keep=("model_week", *POSITION)))
            self.table.write(scored, batch_id)
        finally:
            records.unpersist()

    def documents(self) -> DataFrame:
        return self.table.read().drop("batch_id")


def start_current_model_stream(records: DataFrame, handler: CurrentModelBatch, checkpoint_dir: str) -> StreamingQuery:
    """Score topic records as they come, always with the model in use."""
    return records.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir).start()
