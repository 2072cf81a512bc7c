"""What jobs leave for later runs: models in use, seen keys, and training from export files."""

from __future__ import annotations

import csv
import math
import os

from pyspark.sql import functions as F

from delaycast.plans import history, ingest, scoring
from delaycast.plans.training import fit_delay_model, training_report
from delaycast.operators.features import training_rows
from delaycast.schemas import FEED_FIELDS
from delaycast.sources.history import history_typed, read_history_lines
from delaycast.sources.models import latest_model
from delaycast.sources.tables import read_table


def test_scoring_takes_the_latest_saved_model(spark, sf0001, scratch):
    models, topic_only = f"{scratch}/models", f"{scratch}/tables"
    assert latest_model(spark, models) is None
    history.delay_model_training(spark, sf0001, models)
    first = latest_model(spark, models)
    history.delay_model_training(spark, sf0001, models)
    second = latest_model(spark, models)
    assert first and second and first != second
    read_table(spark, sf0001, "topic_messages").write.parquet(f"{topic_only}/topic_messages.parquet")
    assert scoring.delay_scoring(spark, topic_only, models).count() > 0  # there is no history to train on


def test_second_ingest_run_sends_nothing(spark, sf0001, scratch):
    for number, job in enumerate([ingest.feed_ingest, ingest.feed_ingest_daily_key]):
        state = f"{scratch}/{number}"
        sent = job(spark, sf0001, state).count()
        assert sent > 0 and spark.read.parquet(f"{state}/topic").count() == sent
        assert job(spark, sf0001, state).count() == 0
        assert spark.read.parquet(f"{state}/topic").count() == sent


def test_interrupted_ingest_run_is_repeated(spark, sf0001, scratch):
    whole = sorted(map(tuple, ingest.feed_ingest(spark, sf0001, f"{scratch}/whole").collect()))
    handler = ingest.IngestBatch(
        spark, read_table(spark, sf0001, "station_regions"), f"{scratch}/cut/sent", f"{scratch}/cut/seen"
    )
    first = ingest.first_per_key(read_table(spark, sf0001, "feed_rows"))
    handler.ledger.write(first, 0)  # the run stopped after it had written its keys
    assert sorted(map(tuple, ingest.feed_ingest(spark, sf0001, f"{scratch}/cut").collect())) == whole


def test_csv_files_and_table_train_the_same_model(spark, sf0001, scratch):
    runs = read_table(spark, sf0001, "history_runs")
    os.makedirs(f"{scratch}/csv")
    by_file = {}
    for r in runs.collect():
        by_file.setdefault(r.source_file, []).append([r[f] for f in FEED_FIELDS])
    for name, rows in by_file.items():
        with open(f"{scratch}/csv/{name}", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, quoting=csv.QUOTE_NOTNULL).writerows([FEED_FIELDS, *rows])
    texts = [F.col(f) for f in FEED_FIELDS]
    lines = read_history_lines(spark, f"{scratch}/csv").select(*texts)
    header = lines.filter(F.col("categoria") == "categoria")
    assert lines.exceptAll(header).exceptAll(runs.select(*texts)).isEmpty()
    got = {r.name: r.value for r in history.train_from_csv(spark, f"{scratch}/csv", f"{scratch}/models").collect()}
    rows = training_rows(history_typed(runs))
    split = F.when(F.col("numTreno") % 5 == 0, F.lit("test")).otherwise(F.lit("train"))
    run = fit_delay_model(rows.withColumn("split", split))
    report = training_report(run).first()
    want = {**dict(run.model.terms()), "train_rows": report.train_rows, "test_rows": report.test_rows, "train_rmse": report.train_rmse, "test_rmse": report.rmse}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-6, abs_tol=1e-9) for k in want)
