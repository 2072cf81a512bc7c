"""Streams on small built inputs: stream output equals the batch result across a restart."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from delaycast.operators.dedup import first_row_per_train
from delaycast.operators.regions import region_dimension
from delaycast.plans.ingest import ingest_messages
from delaycast.schemas import FEED_FIELDS
from delaycast.streaming.first_sighting import FirstSightingBatch, start_first_sighting_stream
from delaycast.streaming.ingest import IngestBatch, sent_messages, start_ingest_stream
from delaycast.streaming.ledger import BatchTable, latest_per_key

SCHEMA = "poll_id bigint, polled_at timestamp, feed_day date, line_no int, " + ", ".join(
    f"{f} string" for f in FEED_FIELDS
)


def _poll(pid, trains, bad=()):
    t = dt.datetime(2024, 7, 3, 6) + dt.timedelta(hours=pid)
    rows = []
    for i, train in enumerate(trains):
        dep = "31/02/2024 08:00:00" if train in bad else f"03/07/2024 0{pid % 10}:00:00"
        rows.append((pid, t, t.date(), i + 1, "REG", train, "ALPHA", dep, "1", "BETA", "03/07/2024 10:00:00", str(pid), "", ""))
    return rows


POLLS = [
    _poll(0, ["1", "2"]),
    _poll(1, ["1", "2", "3"], bad={"3"}),
    _poll(2, ["1", "2", "3", "4"]),
    _poll(3, ["1", "4", "5", "05"]),
    _poll(4, ["6", "1"]),
]


def _land(spark, folder, polls, start):
    for i, rows in enumerate(polls):
        path = f"{folder}/poll-{start + i:04d}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (1_000_000 + start + i, 1_000_000 + start + i))


def _stream(spark, landing):
    return (
        spark.readStream.schema(spark.createDataFrame([], SCHEMA).schema)
        .option("maxFilesPerTrigger", "2")
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


@pytest.fixture()
def regions(spark):
    return spark.createDataFrame([("ALPHA", "NORD")], "station string, region string")


def test_ingest_stream_with_restart_equals_batch(spark, scratch, regions):
    landing = f"{scratch}/landing"
    handler = IngestBatch(spark, regions, f"{scratch}/out", f"{scratch}/ledger", topic_dir=f"{scratch}/topic")
    _land(spark, landing, POLLS[:2], 0)
    start_ingest_stream(_stream(spark, landing), handler, f"{scratch}/ck", available_now=True).awaitTermination(300)
    _land(spark, landing, POLLS[2:], 2)
    start_ingest_stream(_stream(spark, landing), handler, f"{scratch}/ck", available_now=True).awaitTermination(300)
    got = sorted(map(tuple, sent_messages(handler).drop("feed_day").collect()))
    feed = spark.createDataFrame([r for p in POLLS for r in p], SCHEMA)
    want = sorted(map(tuple, ingest_messages(feed, region_dimension(regions)).collect()))
    assert got == want
    assert "3" not in {r[1] for r in got}
    assert spark.read.parquet(f"{scratch}/topic").count() == len(want)


def test_replayed_batch_rewrites_its_own_rows(spark, scratch, regions):
    feed = spark.createDataFrame([r for p in POLLS for r in p], SCHEMA)
    handler = IngestBatch(spark, regions, f"{scratch}/out", f"{scratch}/ledger")
    handler(feed.filter("poll_id < 2"), 0)
    handler(feed.filter("poll_id >= 2"), 1)
    handler(feed.filter("poll_id >= 2"), 1)
    got = sorted(map(tuple, sent_messages(handler).collect()))
    want = sorted(map(tuple, ingest_messages(feed, region_dimension(regions)).collect()))
    assert got == want


def test_first_sighting_stream_equals_batch(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, POLLS, 0)
    handler = FirstSightingBatch(spark, f"{scratch}/out")
    start_first_sighting_stream(_stream(spark, landing), handler, f"{scratch}/ck", available_now=True).awaitTermination(300)
    got = sorted(map(tuple, handler.sightings().collect()))
    feed = spark.createDataFrame([r for p in POLLS for r in p], SCHEMA)
    want = sorted(map(tuple, first_row_per_train(feed).drop("sightings").collect()))
    assert got == want
    counts = handler.table.read().groupBy("numTreno").count().filter(F.col("count") > 1).count()
    assert counts == 0


def test_latest_per_key(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t", spark.createDataFrame([], "k string, v long").schema)
    table.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    table.write(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    got = {r.k: r.v for r in latest_per_key(table.read(), ["k"]).collect()}
    assert got == {"a": 2, "b": 1}


def test_csv_snapshots_stream_equals_batch(spark, scratch, regions):
    import csv

    from delaycast.sources.feed import read_snapshot_csv, snapshot_csv_stream, snapshot_rows

    landing = f"{scratch}/csv"
    os.makedirs(landing)
    for i, rows in enumerate(POLLS):
        path = f"{landing}/export_20240703_{i:02d}.csv"
        with open(path, "w", newline="", encoding="utf-8") as f:
            csv.writer(f).writerows([r[4:] for r in rows])
        os.utime(path, (1_000_000 + i * 60, 1_000_000 + i * 60))
    batch = snapshot_rows(read_snapshot_csv(spark, landing))
    rows = batch.collect()
    assert len({(r.poll_id, r.line_no) for r in rows}) == len(rows) == sum(len(p) for p in POLLS)
    assert {r.feed_day for r in rows} == {dt.date(2024, 7, 3)}
    first_poll = sorted((r for r in rows if r.polled_at == min(x.polled_at for x in rows)), key=lambda r: r.line_no)
    assert [r.numTreno for r in first_poll] == ["1", "2"]
    want = sorted(map(tuple, ingest_messages(batch, region_dimension(regions)).collect()))
    handler = IngestBatch(spark, regions, f"{scratch}/out", f"{scratch}/ledger", from_csv=True)
    stream = snapshot_csv_stream(spark, landing, max_files_per_trigger=2)
    start_ingest_stream(stream, handler, f"{scratch}/ck", available_now=True).awaitTermination(300)
    got = sorted(map(tuple, sent_messages(handler).collect()))
    assert got == want and len(got) == 6


def test_hourly_stream_finalises_closed_hours(spark, scratch, sf0001):
    from delaycast.functions.times import parse_iso_utc
    from delaycast.plans.reports import hourly_region_delay
    from delaycast.plans.scoring import score_records
    from delaycast.plans.training import train_delay_model
    from delaycast.sources.tables import read_table
    from delaycast.streaming.scoring import start_hourly_region_stream

    model = train_delay_model(read_table(spark, sf0001, "history_runs")).model
    topic = read_table(spark, sf0001, "topic_messages")
    scored = score_records(topic, model, keep=("partition", "offset", "timestamp"))
    times = scored.select("partition", "offset", parse_iso_utc("oraPart").alias("t")).filter("t is not null")
    ordered = topic.join(times, ["partition", "offset"]).orderBy("t").drop("t").collect()
    landing = f"{scratch}/landing"
    quarter = len(ordered) // 4 + 1
    last_but_one = None
    for i in range(4):
        part = ordered[i * quarter:(i + 1) * quarter]
        path = f"{landing}/part-{i}"
        spark.createDataFrame(part, topic.schema).coalesce(1).write.parquet(path)
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (2_000_000 + i, 2_000_000 + i))
        if i == 2:
            last_but_one = max(r.t for r in times.join(
                spark.createDataFrame(ordered[: (i + 1) * quarter], topic.schema).select("partition", "offset"),
                ["partition", "offset"]).collect())
    stream = (
        spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", "1")
        .option("recursiveFileLookup", "true").parquet(landing)
    )
    out = f"{scratch}/hourly"
    q = start_hourly_region_stream(stream, model, out, f"{scratch}/ck", watermark="1 hour", available_now=True)
    q.awaitTermination(300)
    got = {(r.regione, r.hour_start): r for r in spark.read.parquet(out).collect()}
    want = {(r.regione, r.hour_start): r for r in hourly_region_delay(scored).collect()}
    assert got and set(got) <= set(want)
    for key, row in got.items():
        assert row.docs == want[key].docs
        assert math.isclose(row.avg_pred, want[key].avg_pred, rel_tol=1e-9)
    closed = last_but_one - dt.timedelta(hours=2)
    assert {k for k in want if k[1] < closed} <= set(got)


def _land_topic(spark, topic, folder, parts, start):
    rows = sorted(topic.collect(), key=lambda r: (r.partition, r.offset))
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if not chunk:
            continue
        path = f"{folder}/part-{start + i:03d}"
        spark.createDataFrame(chunk, topic.schema).coalesce(1).write.parquet(path)
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (3_000_000 + start + i, 3_000_000 + start + i))


def test_scoring_and_totals_streams_survive_a_restart(spark, scratch, sf0001):
    from delaycast.plans.reports import region_totals
    from delaycast.plans.scoring import DOC_SCHEMA, score_records
    from delaycast.plans.training import train_delay_model
    from delaycast.sources.sinks import read_index_bulk
    from delaycast.sources.tables import read_table
    from delaycast.streaming.scoring import (
        TOTALS_SCHEMA,
        DocumentsBatch,
        TotalsBatch,
        start_region_totals_stream,
        start_scoring_stream,
    )

    model = train_delay_model(read_table(spark, sf0001, "history_runs")).model
    topic = read_table(spark, sf0001, "topic_messages")
    first, second = topic.filter("offset < 200"), topic.filter("offset >= 200")
    landing = f"{scratch}/landing"
    docs = DocumentsBatch(spark, f"{scratch}/docs", index_dir=f"{scratch}/index")
    totals = TotalsBatch(spark, f"{scratch}/totals", TOTALS_SCHEMA, ["regione"])

    def run():
        stream = lambda: (
            spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(landing)
        )
        start_scoring_stream(stream(), model, docs, f"{scratch}/ck-docs", available_now=True).awaitTermination(300)
        start_region_totals_stream(stream(), model, totals, f"{scratch}/ck-totals", available_now=True).awaitTermination(300)

    _land_topic(spark, first, landing, 2, 0)
    run()
    _land_topic(spark, second, landing, 2, 2)
    run()
    from helpers import compare

    batch = score_records(topic, model)
    want = batch.collect()
    assert compare(docs.documents().select(*batch.columns).collect(), want, rel=1e-9) is None
    assert read_index_bulk(spark, f"{scratch}/index", DOC_SCHEMA).count() == len(want)
    want_totals = {r.regione: r for r in region_totals(batch).collect()}
    got_totals = {r.regione: r for r in totals.current().collect()}
    assert set(got_totals) == set(want_totals)
    for region, r in want_totals.items():
        assert got_totals[region].docs == r.docs
        assert math.isclose(got_totals[region].avg_pred, r.avg_pred, rel_tol=1e-9)
