"""Jobs without an SQL statement, checked against brute-force Python over their inputs."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from delaycast.operators.features import REGRESSION_FEATURES
from delaycast.plans import history, reports, scoring
from delaycast.plans.training import score_training_rows, train_delay_model
from delaycast.sources.tables import read_table


@pytest.fixture(scope="module")
def scored_rows(spark, sf001):
    model = scoring.trained_model(spark, sf001)
    topic = read_table(spark, sf001, "topic_messages")
    return scoring.score_records(topic, model, keep=("partition", "offset", "timestamp")).collect()


def _valid(x):
    return x is not None and not math.isnan(x)


def test_predictions_are_the_linear_form(spark, sf001):
    run = train_delay_model(read_table(spark, sf001, "history_runs"))
    terms = dict(run.model.terms())
    rows = score_training_rows(run).select(*REGRESSION_FEATURES, "prediction").collect()
    for r in rows:
        want = terms["intercept"] + sum(terms[f] * float(r[f]) for f in REGRESSION_FEATURES)
        assert math.isclose(r.prediction, want, rel_tol=1e-9, abs_tol=1e-9)


def test_preview_is_the_first_ten_held_out_rows(spark, sf001):
    preview = history.preview_predictions(spark, sf001).collect()
    test = sorted(
        (r.source_file, r.line_no) for r in history.delay_predict(spark, sf001).collect() if r.split == "test"
    )
    assert [(r.source_file, r.line_no) for r in preview] == test[:10]


def test_hourly_region_series(spark, sf001, scored_rows):
    want = defaultdict(list)
    for r in scored_rows:
        try:
            t = dt.datetime.strptime(r.oraPart, "%Y-%m-%dT%H:%M:%S.%fZ")
        except (TypeError, ValueError):
            continue
        if len(r.oraPart) != 24:
            continue
        want[(r.regione, t.replace(minute=0, second=0, microsecond=0))].append(r)
    got = {(r.regione, r.hour_start): r for r in reports.hourly_region_delay(spark.createDataFrame(scored_rows)).collect()}
    assert set(got) == set(want)
    for key, rows in want.items():
        g = got[key]
        arr = [r.ritardoArr for r in rows if _valid(r.ritardoArr)]
        assert g.docs == len(rows)
        assert (g.avg_arr is None and not arr) or math.isclose(g.avg_arr, sum(arr) / len(arr), rel_tol=1e-9)
        assert math.isclose(g.avg_pred, sum(r.prediction for r in rows) / len(rows), rel_tol=1e-9)


def test_error_by_category_and_region_totals(spark, scored_rows):
    df = spark.createDataFrame(scored_rows)
    by_cat = defaultdict(list)
    by_region = defaultdict(list)
    for r in scored_rows:
        by_region[r.regione].append(r)
        if _valid(r.ritardoArr):
            by_cat[r.categoria].append(r.prediction - r.ritardoArr)
    for g in reports.error_by_category(df).collect():
        e = by_cat[g.categoria]
        assert g.n == len(e)
        assert math.isclose(g.rmse, math.sqrt(sum(x * x for x in e) / len(e)), rel_tol=1e-9)
        assert math.isclose(g.mae, sum(abs(x) for x in e) / len(e), rel_tol=1e-9)
        assert math.isclose(g.bias, sum(e) / len(e), rel_tol=1e-9, abs_tol=1e-12)
    totals = {g.regione: g for g in reports.region_totals(df).collect()}
    assert set(totals) == set(by_region)
    for region, rows in by_region.items():
        assert totals[region].docs == len(rows)
        assert math.isclose(totals[region].max_pred, max(r.prediction for r in rows), rel_tol=1e-12)


def test_upsert_keeps_the_latest_message_per_run(spark, sf001, scored_rows):
    latest = {}
    for r in scored_rows:
        key = f"{r.Id_treno}|{r.oraPart}"
        order = (r.timestamp, r.partition, r.offset)
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, r)
    got = {r.doc_id: r for r in scoring.index_upsert_by_run(spark, sf001).collect()}
    assert set(got) == set(latest)
    for key, (_, r) in latest.items():
        assert (got[key].partition, got[key].offset) == (r.partition, r.offset)
        assert math.isclose(got[key].prediction, r.prediction, rel_tol=1e-9)


def test_quarantine_counts_sum_to_quarantine(spark, sf001):
    total = sum(r.messages for r in reports.quarantine_by_reason(spark, sf001).collect())
    assert total == scoring.malformed_messages_quarantine(spark, sf001).count() > 0


def test_daily_error(spark, scored_rows):
    by_day = defaultdict(list)
    for r in scored_rows:
        if _valid(r.ritardoArr) and r.oraPart and len(r.oraPart) == 24 and r.oraPart.endswith("Z"):
            by_day[dt.date.fromisoformat(r.oraPart[:10])].append(r.prediction - r.ritardoArr)
    got = {g.day: g for g in reports.daily_error(spark.createDataFrame(scored_rows)).collect()}
    assert set(got) == set(by_day)
    for day, e in by_day.items():
        assert got[day].n == len(e)
        assert math.isclose(got[day].rmse, math.sqrt(sum(x * x for x in e) / len(e)), rel_tol=1e-9)


def test_message_lateness(spark, sf001):
    rows = reports.message_lateness(spark, sf001).collect()
    assert rows and all(r.p50_minutes <= r.p90_minutes <= r.p99_minutes <= r.max_minutes for r in rows)
    assert sum(r.messages for r in rows) <= read_table(spark, sf001, "topic_messages").count()
