"""The live system on small inputs: both streams stop and restart, and models change while one runs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from delaycast.operators.regions import region_dimension
from delaycast.plans.ingest import ingest_messages, publishable
from delaycast.plans.retraining import fit_on_all, rows_known_by
from delaycast.plans.scoring import score_records
from delaycast.schemas import FEED_FIELDS
from delaycast.sources.feed import read_snapshot_csv, snapshot_csv_stream, snapshot_rows
from delaycast.sources.models import publish_model
from delaycast.sources.sinks import to_topic_records
from delaycast.sources.tables import read_table
from delaycast.sources.topic import topic_file_stream
from delaycast.streaming import live
from delaycast.streaming.ingest import IngestBatch, sent_messages, start_ingest_stream
from delaycast.streaming.ledger import BatchTable
from helpers import compare


@pytest.fixture(scope="module")
def model(spark, sf0001):
    return fit_on_all(rows_known_by(read_table(spark, sf0001, "history_runs"), None, None))


def _stopping(handler):
    """A handler that raises after it has done its batch."""

    def handle(batch, batch_id):
        handler(batch, batch_id)
        raise RuntimeError("made-up stop")

    return handle


def _land_exports(spark, tables_dir, landing, half):
    """Write half of the table's export files as they were fetched; returns their lines."""
    lines = []
    for x in read_table(spark, tables_dir, "feed_csv_files").orderBy("poll_id").collect():
        if x.poll_id % 2 != half:
            continue
        os.makedirs(landing, exist_ok=True)
        with open(f"{landing}/{x.feed_day:%Y%m%d}_{x.polled_at:%Y%m%dT%H%M%S}Z.csv", "w", encoding="utf-8", newline="") as file:
            file.write(x.content)
        for i, fields in enumerate(filter(None, csv.reader(io.StringIO(x.content, newline="")))):
            fields = [*fields, *[None] * (10 - len(fields))]
            fields[1] = fields[1] or None
            lines.append((x.poll_id, x.polled_at, x.feed_day, i, *fields))
    return lines


def test_exports_go_through_both_streams_into_the_index(spark, scratch, sf0001, model):
    regions = read_table(spark, sf0001, "station_regions")
    landing, topic, index = f"{scratch}/landing", f"{scratch}/topic", f"{scratch}/index"
    handler = live.sending_batch(spark, regions, f"{scratch}/state", live.publish_to_files(topic), from_csv=True, compact_every=1)
    write = live.index_files(index)

    def send(h):
        start_ingest_stream(snapshot_csv_stream(spark, landing), h, f"{scratch}/ck-send", available_now=True).awaitTermination(300)

    def score(w):
        live.start_index_stream(topic_file_stream(spark, topic), model, w, f"{scratch}/ck-score", available_now=True).awaitTermination(300)

    lines = _land_exports(spark, sf0001, landing, 0)
    send(handler)
    with pytest.raises(StreamingQueryException):
        score(_stopping(write))
    lines += _land_exports(spark, sf0001, landing, 1)
    with pytest.raises(StreamingQueryException):
        send(_stopping(handler))
    send(handler)
    score(write)

    schema = "poll_id bigint, polled_at timestamp, feed_day date, line_no int, " + ", ".join(f"{f} string" for f in FEED_FIELDS)
    # the second half came later, whatever its polls say
    order = [(r[0] + 10_000 * (r[0] % 2), r[1] + dt.timedelta(days=900 * (r[0] % 2)), *r[2:]) for r in lines]
    messages = ingest_messages(spark.createDataFrame(order, schema), region_dimension(regions))
    assert compare(sent_messages(handler).select(*messages.columns).collect(), messages.collect()) is None
    want = score_records(to_topic_records(publishable(messages), F.col("value")), model, keep=("timestamp",)).drop("timestamp")
    got = live.read_live_index(spark, index).select(*want.columns)
    assert compare(got.collect(), want.collect()) is None


def test_stream_of_export_files_equals_reading_them_at_once(spark, scratch, sf0001):
    regions, landing = read_table(spark, sf0001, "station_regions"), f"{scratch}/landing"
    for half in (0, 1):
        _land_exports(spark, sf0001, landing, half)
    handler = IngestBatch(spark, regions, f"{scratch}/out", f"{scratch}/seen", from_csv=True)
    stream = snapshot_csv_stream(spark, landing)
    start_ingest_stream(stream, handler, f"{scratch}/ck", available_now=True).awaitTermination(300)
    want = ingest_messages(snapshot_rows(read_snapshot_csv(spark, landing)), region_dimension(regions))
    assert want.count() > 0
    assert compare(sent_messages(handler).select(*want.columns).collect(), want.collect()) is None


def test_saved_model_scores_the_next_batch_and_a_replay_takes_the_recorded_one(spark, scratch, sf0001, model):
    topic = read_table(spark, sf0001, "topic_messages").filter("timestamp < '2024-07-08'")
    other = fit_on_all(rows_known_by(read_table(spark, sf0001, "history_runs").limit(200), None, None))
    handler = live.CurrentModelBatch(spark, f"{scratch}/models", f"{scratch}/out")
    with pytest.raises(LookupError):
        handler(topic, 0)
    early, late = topic.filter("offset % 2 = 0"), topic.filter("offset % 2 = 1")
    publish_model(spark, model, f"{scratch}/models")
    handler(early, 0)
    publish_model(spark, other, f"{scratch}/models")
    live.CurrentModelBatch(spark, f"{scratch}/models", f"{scratch}/out")(early, 0)  # after a restart
    handler(late, 1)
    want = score_records(early, model).unionByName(score_records(late, other))
    assert compare(handler.documents().select(*want.columns).collect(), want.collect()) is None
    assert {str(r.model_week) for r in handler.documents().select("model_week").distinct().collect()} == {"2024-07-01"}


@pytest.mark.parametrize("partitions", [(), ("day",)])
def test_compacted_table_reads_and_replays_alike(spark, scratch, partitions):
    schema = spark.createDataFrame([], "day date, v long").schema
    plain = BatchTable(spark, f"{scratch}/plain", schema, partitions)
    compacted = BatchTable(spark, f"{scratch}/compacted", schema, partitions, compact_every=2)
    rows = lambda df: sorted(map(str, df.select("day", "v", "batch_id").collect()))
    day = dt.date(2024, 7, 1)
    for n in (0, 1, 2, 3, 4, 4, 5):
        batch = spark.createDataFrame([(day + dt.timedelta(days=n % 2), n), (day, 10 * n)], schema)
        for table in (plain, compacted):
            table.write(batch, n)
            if n == 4:
                table.write(batch, n)
        assert rows(compacted.read()) == rows(plain.read())
        assert rows(compacted.before(n)) == rows(plain.before(n))
        assert rows(compacted.of_batch(n)) == rows(plain.of_batch(n))
    compacted.write(batch, 5)
    # the last batch before a snapshot may run again: it reads and rewrites its own stretch
    assert rows(compacted.before(3)) == rows(plain.before(3))
    assert len(compacted.read().inputFiles()) < len(plain.read().inputFiles())


def test_message_dated_next_year_closes_no_hour(spark, scratch, sf0001, model):
    from delaycast.streaming.scoring import start_hourly_region_stream

    topic = read_table(spark, sf0001, "topic_messages").filter("timestamp < '2024-07-20'")
    # a made-up message whose departure lies a year ahead
    value = F.regexp_replace(F.decode("value", "UTF-8"), '"2024-07', '"2025-07').cast("binary")
    wrong = topic.filter("offset = 1").withColumn("value", value)
    parts = [topic.filter("timestamp < '2024-07-05'").unionByName(wrong), topic.filter("timestamp >= '2024-07-05' and timestamp < '2024-07-15'"), topic.filter("timestamp >= '2024-07-15'")]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = topic_file_stream(spark, f"{scratch}/landing")
        start_hourly_region_stream(stream, model, f"{scratch}/hours", f"{scratch}/ck", available_now=True).awaitTermination(300)
    hours = spark.read.parquet(f"{scratch}/hours")
    assert hours.filter("hour_start >= '2024-07-06'").count() > 0
    assert hours.filter("hour_start >= '2025-01-01'").count() == 0
