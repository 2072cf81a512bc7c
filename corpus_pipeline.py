"""Prepare a corpus: from documents to token ids.

Documents whose language can't be told and toxic ones go, one of each group of near
duplicates stays, sources are mixed to their target weights, and the texts are encoded.
Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.config import new_work_dir
from delaycast.llm import jobs, language, mixing, near_duplicates, toxicity
from delaycast.llm.shared import free_prefix
from delaycast.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is too uncertain."""
    prefix = free_prefix(docs)
    found = language.identify_language(docs, language.fit_language_model(docs), prefix=prefix)
    return found.filter(F.col(prefix + "accepted")).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are rather toxic than not, by the labels of the data folder."""
    prefix = free_prefix(docs)
    model = toxicity.fit_toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model, prefix=prefix).filter(F.col(prefix + "score") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of a repeated id.

    Documents without an id are never linked, and all stay.
    """
    row = free_prefix(docs) + "row"
    dropped = near_duplicates.near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti")
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn(row, unnamed).dropDuplicates(["doc_id", row]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target of words."""
    prefix = free_prefix(docs)
    mixed = mixing.mix_sources(docs, prefix=prefix)
    copies = F.array_repeat(F.lit(0), F.col(prefix + "copies"))
    return mixed.withColumn(prefix + "copy", F.explode(copies)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with checksums of the ids and of the text decoded from them."""
    return jobs.encoded_digests(docs, with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents of a data folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
