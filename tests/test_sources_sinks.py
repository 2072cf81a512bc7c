"""Readers of export files and writers of topic and index records, round trips."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from delaycast.plans.scoring import DOC_SCHEMA
from delaycast.schemas import FEED_FIELDS
from delaycast.sources.feed import read_snapshot_csv
from delaycast.sources.history import history_typed, read_history_csv
from delaycast.sources.sinks import read_index_bulk, to_topic_records, write_index_bulk, write_topic_files
from delaycast.sources.tables import read_table
from delaycast.sources.topic import decode_topic

# Export lines are made up for the test, with a quoted comma, a doubled quote and a
# field spanning two lines.
LINES = [
    FEED_FIELDS,
    ["REG", "101", "ALPHA", "03/07/2024 08:05:00", "3", "BETA", "03/07/2024 09:10:00", "5", "", ""],
    ["IC", "12.7", "CASTEL D\\'ORVA", "3/7/2024 8:05:00", " 12 ", "BETA", "", "", 'note, "late"', "line\nbreak"],
    ["FR", "007", "NONE", "03/07/2024 08:05:00", "x", "null", "03/07/2024 09:10:00", "2147483648", "", ""],
]


def _write_csv(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows(rows)


def test_history_csv_typed(spark, scratch):
    _write_csv(scratch, "export_20240703.csv", LINES)
    _write_csv(scratch, "export_20240704.csv", LINES)
    df = read_history_csv(spark, scratch)
    rows = sorted(df.collect(), key=lambda r: (r.source_file, r.categoria))
    assert len(rows) == 6 and rows[0].source_file == "export_20240703.csv"
    fr = [r for r in rows if r.categoria == "FR"][0]
    assert (fr.numTreno, fr.ritardoPart, fr.ritardoArr, fr.stazPart, fr.stazArr) == (7, None, None, "NONE", "null")
    ic = [r for r in rows if r.categoria == "IC"][0]
    assert (ic.numTreno, ic.ritardoPart, ic.provvedimenti, ic.variazioni) == (None, None, 'note, "late"', "line\nbreak")


def test_history_csv_inferred_takes_names_from_header(spark, scratch):
    _write_csv(scratch, "export_20240703.csv", LINES)
    df = read_history_csv(spark, scratch, infer_types=True)
    assert df.columns[:10] == FEED_FIELDS
    assert dict(df.dtypes)["ritardoPart"] == "string"


def test_typed_table_equals_typed_csv(spark, sf0001, scratch):
    runs = read_table(spark, sf0001, "history_runs")
    by_file = {}
    for r in runs.orderBy("source_file", "line_no").collect():
        by_file.setdefault(r.source_file, []).append(["" if r[f] is None else r[f] for f in FEED_FIELDS])
    for name, rows in list(by_file.items())[:3]:
        _write_csv(scratch, name, rows)
    from_csv = read_history_csv(spark, scratch)
    from_table = history_typed(runs.filter(F.col("source_file").isin(list(by_file)[:3])))
    cols = ["source_file", "numTreno", "ritardoPart", "ritardoArr", "categoria"]
    # CSV turns empty fields into nulls; the table keeps "" for text.
    norm = [F.col(c) for c in cols[:4]] + [F.when(F.col("categoria") != "", F.col("categoria")).alias("categoria")]
    a = sorted(map(tuple, from_csv.select(*norm).collect()), key=str)
    b = sorted(map(tuple, from_table.select(*norm).collect()), key=str)
    assert a == b


def test_snapshot_csv_keeps_text(spark, scratch):
    _write_csv(scratch, "snapshot.csv", LINES)
    with open(os.path.join(scratch, "snapshot.csv"), "a", encoding="utf-8") as f:
        f.write("REG,,ALPHA\n")  # made-up short line with an empty train number
    from delaycast.sources.feed import snapshot_rows

    rows = snapshot_rows(read_snapshot_csv(spark, scratch)).orderBy("line_no").collect()
    assert len(rows) == 5 and rows[0].numTreno == "numTreno" and rows[2].ritardoPart == " 12 "
    assert rows[1].provvedimenti == "" and rows[2].oraArr == "" and rows[2].variazioni == "line\nbreak"
    assert (rows[4].numTreno, rows[4].stazPart, rows[4].oraPart) == (None, "ALPHA", "")


def test_topic_records_round_trip(spark, scratch):
    msgs = spark.createDataFrame([('{"numTreno":"101","regione":"R"}',), ('{"numTreno":"7"}',)], "v string")
    records = to_topic_records(msgs, F.col("v"))
    write_topic_files(records, f"{scratch}/topic")
    back = spark.read.parquet(f"{scratch}/topic").withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("long"))
    assert back.where(F.col("key").isNull()).count() == 2
    assert sorted(r.numTreno for r in decode_topic(back).collect()) == ["101", "7"]


def _docs(spark, rows):
    base = [None] * len(DOC_SCHEMA.fields)
    data = []
    for train, pred in rows:
        r = list(base)
        r[DOC_SCHEMA.names.index("Id_treno")] = train
        r[DOC_SCHEMA.names.index("prediction")] = pred
        r[DOC_SCHEMA.names.index("ritardoArr")] = float("nan")
        data.append(tuple(r))
    return spark.createDataFrame(data, DOC_SCHEMA)


def test_index_append_keeps_every_document(spark, scratch):
    docs = _docs(spark, [("101", 1.0), ("101", 1.0), ("7", 2.5)])
    write_index_bulk(docs, f"{scratch}/ix")
    back = read_index_bulk(spark, f"{scratch}/ix", DOC_SCHEMA)
    assert back.count() == 3 and back.filter(F.isnan("ritardoArr")).count() == 3


def test_index_upsert_is_idempotent_and_newest_wins(spark, scratch):
    docs = _docs(spark, [("101", 1.0), ("7", 2.5)]).withColumn("doc_id", F.col("Id_treno")).withColumn("v", F.lit(1))
    write_index_bulk(docs, f"{scratch}/ix", id_col="doc_id", version_col="v")
    write_index_bulk(docs, f"{scratch}/ix", id_col="doc_id", version_col="v")
    newer = _docs(spark, [("101", 9.0)]).withColumn("doc_id", F.col("Id_treno")).withColumn("v", F.lit(2))
    older = _docs(spark, [("7", 0.0)]).withColumn("doc_id", F.col("Id_treno")).withColumn("v", F.lit(0))
    write_index_bulk(newer.unionByName(older), f"{scratch}/ix", id_col="doc_id", version_col="v")
    got = {r.doc_id: r.prediction for r in read_index_bulk(spark, f"{scratch}/ix", DOC_SCHEMA).collect()}
    assert got == {"101": 9.0, "7": 2.5}


def test_connector_options():
    from delaycast.sources.sinks import es_sink_options, kafka_sink_options
    from delaycast.sources.topic import kafka_source_options

    src = kafka_source_options("broker:29092", max_offsets_per_trigger=1000)
    assert src == {
        "kafka.bootstrap.servers": "broker:29092",
        "subscribe": "data",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }
    assert kafka_sink_options("broker:29092") == {"kafka.bootstrap.servers": "broker:29092", "topic": "data"}
    assert es_sink_options()["es.port"] == "9200" and "es.mapping.id" not in es_sink_options()
    assert es_sink_options(id_col="doc_id")["es.write.operation"] == "upsert"


def test_bulk_files_are_bounded(spark, scratch):
    docs = _docs(spark, [(str(i), float(i)) for i in range(25)]).coalesce(1)
    write_index_bulk(docs, f"{scratch}/ix", docs_per_file=10)
    files = [f for f in os.listdir(f"{scratch}/ix") if f.startswith("part-")]
    assert len(files) == 3
    assert read_index_bulk(spark, f"{scratch}/ix", DOC_SCHEMA).count() == 25


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from delaycast.__main__ import JOBS, main

    assert "feed_ingest" in JOBS and len(JOBS) >= 50
    assert main(["feed_ingest", sf0001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_inferred_history_types(spark, sf001):
    from delaycast.plans.history import history_read_inferred

    types = dict(history_read_inferred(spark, sf001).dtypes)
    # Dirty numbers ("12A", "NaN", "12.7") keep the train number and delays as text.
    assert types["categoria"] == "string" and types["source_file"] == "string"
    assert set(types.values()) <= {"string", "int", "bigint", "double", "boolean"}
