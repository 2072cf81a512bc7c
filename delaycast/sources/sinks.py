"""Sinks: the message topic and the search index.

Both have a connector path (Kafka, Elasticsearch) and a file path that writes the
same records from the executors, for offline runs and replays:

* topic files hold Kafka-shaped records (``key``, ``value``, ``timestamp``);
* index files hold Elasticsearch bulk requests as NDJSON: one action line, then
  one document line.  With an id column the action names ``_id`` and an external
  version, so a re-sent document replaces the one it updates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_topic_records(messages: DataFrame, value: Column, stamp: Column | None = None) -> DataFrame:
    """Unkeyed records of the given JSON text, stamped with the ingest time."""
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        (stamp if stamp is not None else F.current_timestamp()).alias("timestamp"),
    )


def kafka_sink_options(bootstrap_servers: str, topic: str = "data") -> dict[str, str]:
    """Options of the Kafka sink for one topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str = "data") -> None:
    """Publish records to Kafka (at least once).  Needs the Kafka connector."""
    records.select("key", "value").write.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic)).save()


def write_topic_files(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write records as Parquet files with Kafka's record columns."""
    records.write.mode(mode).parquet(path)


def _bulk_lines(docs: DataFrame, index: str, id_col: str | None, version_col: str | None) -> DataFrame:
    doc_cols = [c for c in docs.columns if c not in (id_col, version_col)]
    meta = [F.lit(index).alias("_index")]
    if id_col:
        meta.append(F.col(id_col).alias("_id"))
    if version_col:
        meta += [F.col(version_col).cast("long").alias("version"), F.lit("external_gte").alias("version_type")]
    action = F.to_json(F.struct(F.struct(*meta).alias("index")))
    doc = F.to_json(F.struct(*[F.col(c) for c in doc_cols]))
    return docs.select(F.concat_ws("\n", action, doc).alias("value"))


#: Documents per bulk file.  Each file is one bulk request, so it stays a few MB.
BULK_DOCS_PER_FILE = 10_000


def write_index_bulk(
    docs: DataFrame,
    path: str,
    index: str = "tap",
    id_col: str | None = None,
    version_col: str | None = None,
    mode: str = "append",
    docs_per_file: int = BULK_DOCS_PER_FILE,
) -> None:
    """Write documents as bulk NDJSON files from the executors.

    Each task writes files of at most ``docs_per_file`` requests, one bulk request
    per file.  Without ``id_col`` every row is a new document.  With it, ``_id`` is
    that column and ``version_col`` (if given) an external version, so the newest
    write wins.
    """
    lines = _bulk_lines(docs, index, id_col, version_col)
    lines.write.mode(mode).option("maxRecordsPerFile", str(docs_per_file)).text(path)


def es_sink_options(
    nodes: str = "elasticsearch", port: int = 9200, id_col: str | None = None, extra: dict[str, str] | None = None
) -> dict[str, str]:
    """Options of the Elasticsearch connector: append, or upsert by ``id_col``."""
    options = {"es.nodes": nodes, "es.port": str(port)}
    if id_col:
        options.update({"es.mapping.id": id_col, "es.write.operation": "upsert"})
    options.update(extra or {})
    return options


def write_index_es(docs: DataFrame, index: str = "tap", options: dict[str, str] | None = None) -> None:
    """Write documents with the Elasticsearch connector (see :func:`es_sink_options`)."""
    docs.write.format("es").mode("append").options(**(options or es_sink_options())).save(index)


def read_index_bulk(spark: SparkSession, path: str, doc_schema: T.StructType) -> DataFrame:
    """Documents held by bulk files, as the index would hold them.

    Each file is one bounded bulk request and is read whole, so an action line is
    always paired with the document line after it.  Documents without ``_id`` are
    all kept (``doc_id`` null).  Per ``_id`` the highest version wins; on equal
    versions the later file, then the later request in the file.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_modification_time").alias("_written"),
        F.col("_metadata.file_path").alias("_file"),
        F.filter(F.split(F.col("value"), "\n"), lambda line: line != "").alias("_lines"),
    )
    pairs = files.select(
        "_written",
        "_file",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.floor(F.size("_lines") / 2).cast("int") - 1),
                lambda i: F.struct(
                    F.element_at("_lines", i * 2 + 1).alias("action"),
                    F.element_at("_lines", i * 2 + 2).alias("doc"),
                ),
            )
        ).alias("_pos", "_pair"),
    )
    action = F.from_json(F.col("_pair.action"), "index struct<_index string, _id string, version long>")
    docs = pairs.select(
        action.getField("index").getField("_id").alias("doc_id"),
        F.struct(
            F.coalesce(action.getField("index").getField("version"), F.lit(-1)),
            "_written",
            "_file",
            "_pos",
        ).alias("_order"),
        F.from_json(F.col("_pair.doc"), doc_schema).alias("doc"),
    )
    anonymous = docs.filter(F.col("doc_id").isNull()).select("doc_id", "doc.*")
    keyed = (
        docs.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max_by("doc", "_order").alias("doc"))
        .select("doc_id", "doc.*")
    )
    return anonymous.unionByName(keyed)
