"""The stored history of runs, what is trained on it, and models that are compared or tuned."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from delaycast.operators.features import TRAINING_COLUMNS, training_rows
from delaycast.plans import history, retraining, scoring
from delaycast.schemas import FEED_FIELDS
from delaycast.sources.history import history_typed
from delaycast.sources.models import latest_model, latest_version, publish_model
from delaycast.sources.run_history import RunHistory
from delaycast.sources.tables import read_table

FEED = "poll_id bigint, polled_at timestamp, feed_day date, line_no int, " + ", ".join(f"{f} string" for f in FEED_FIELDS)


def _rows(spark, *lines):
    """Made-up snapshot lines of (poll, train, departure, arrival delay)."""
    start = dt.datetime(2024, 7, 3, 6)
    return spark.createDataFrame(
        [(p, start + dt.timedelta(hours=p), start.date(), i, "REG", n, "A", dep, "1", "B", dep, arr, None, "") for i, (p, n, dep, arr) in enumerate(lines)],
        FEED,
    )


def _state(store):
    return {(r.numTreno, r.oraPart): (r.ritardoArr, len(r.polls)) for r in store.read().collect()}


def test_later_states_replace_earlier_ones_and_only_changed_days_are_written(spark, scratch):
    store = RunHistory(spark, f"{scratch}/runs")
    assert store.read().count() == 0
    first = _rows(spark, (1, "7", "3/7/2024 8:05:00", "1"), (1, "9", "04/07/2024 09:00:00", "x"), (2, "007", "03/07/2024 08:05:00", "2"), (2, "8A", "03/07/2024 08:05:00", "2"), (2, "8", "31/02/2024 08:05:00", "2"))
    assert store.merge(first).count() == 2
    want = {(7, "03/07/2024 08:05:00"): (2, 2), (9, "04/07/2024 09:00:00"): (None, 1)}
    assert _state(store) == want
    assert store.merge(first).count() == 0 and _state(store) == want
    # an older snapshot that comes late adds a sighting, not its state
    assert [r.day for r in store.merge(_rows(spark, (0, "7", "03/07/2024 08:05:00", "5"), (2, "9", "04/07/2024 09:00:00", "x")).filter("poll_id = 0")).collect()] == [dt.date(2024, 7, 3)]
    assert _state(store) == want | {(7, "03/07/2024 08:05:00"): (2, 3)}
    store.merge(_rows(spark, (5, "9", "4/7/2024 9:00:00", "+4"), (5, "10", "04/07/2024 09:00:00", "0")))
    assert _state(store) == {(7, "03/07/2024 08:05:00"): (2, 3), (9, "04/07/2024 09:00:00"): (4, 2), (10, "04/07/2024 09:00:00"): (0, 1)}


def test_merging_in_parts_equals_merging_at_once_and_can_be_trained_on(spark, scratch, sf0001):
    feed = read_table(spark, sf0001, "feed_rows")
    parts, whole = RunHistory(spark, f"{scratch}/parts"), RunHistory(spark, f"{scratch}/whole")
    for condition in ("poll_id % 2 = 1", "poll_id % 2 = 0"):
        parts.merge(feed.filter(condition))
    whole.merge(feed)
    assert sorted(map(str, parts.read().collect())) == sorted(map(str, whole.read().collect()))
    model = retraining.fit_on_all(training_rows(whole.read()))
    assert all(math.isfinite(v) for _, v in model.terms())


def test_refreshed_model_takes_the_old_ones_place(spark, scratch, sf0001):
    report = {r.model: r for r in retraining.delay_model_refresh(spark, sf0001, f"{scratch}/models").collect()}
    runs, feed, topic = (read_table(spark, sf0001, t) for t in ("history_runs", "feed_rows", "topic_messages"))
    old = training_rows(history_typed(runs)).count()
    start = topic.agg(F.min("timestamp")).first()[0]
    store = RunHistory(spark, f"{scratch}/runs")
    store.merge(feed.filter(F.col("polled_at") < start))
    assert report["old"].train_rows == old
    assert report["new"].train_rows == old + store.read().dropna(subset=TRAINING_COLUMNS).count() > old
    for name in ("old", "new"):
        assert report[name].live_rows == report["old"].live_rows > 0
    docs = scoring.score_records(topic, scoring.trained_model(spark, sf0001, f"{scratch}/models")).collect()
    errors = [d.prediction - d.ritardoArr for d in docs if d.ritardoArr is not None and not math.isnan(d.ritardoArr)]
    assert len(errors) == report["new"].live_rows
    assert math.isclose(report["new"].rmse, math.sqrt(sum(e * e for e in errors) / len(errors)), rel_tol=1e-9)
    assert math.isclose(report["new"].mae, sum(map(abs, errors)) / len(errors), rel_tol=1e-9)


def test_changed_history_trains_a_new_model(spark, scratch, sf0001):
    tables = f"{scratch}/tables"
    runs = read_table(spark, sf0001, "history_runs")
    runs.write.parquet(f"{tables}/history_runs.parquet")
    first = scoring.trained_model(spark, tables)
    assert scoring.trained_model(spark, tables).terms() == first.terms()
    runs.limit(300).write.mode("append").parquet(f"{tables}/history_runs.parquet")
    assert scoring.trained_model(spark, tables).terms() != first.terms()


def test_each_period_has_its_own_version(spark, scratch):
    class Nothing:
        def save(self, path):
            pass

    first, second = dt.date(2024, 7, 1), dt.date(2024, 7, 8)
    paths = [publish_model(spark, Nothing(), scratch, period=p) for p in (second, first, first)]
    assert latest_model(spark, scratch, dt.date(2024, 7, 7)) == paths[2]
    assert latest_model(spark, scratch, second) == latest_model(spark, scratch) == paths[0]
    assert latest_version(spark, scratch, dt.date(2024, 6, 30)) is None


def test_tuning_reports_mean_fold_errors_and_saves_the_best(spark, scratch, sf0001):
    report = {(r.reg_param, r.elastic_net_param): r for r in history.delay_model_tuning(spark, sf0001, scratch).collect()}
    assert len(report) == 9
    assert math.isclose(report[0.1, 0.5].test_rmse, history.delay_model_training(spark, sf0001).first().rmse, rel_tol=1e-6)
    rows = history._training(spark, sf0001)
    from delaycast.operators.split import keyed_split
    from delaycast.plans.training import DelayModel, fit_delay_model

    rows = keyed_split(rows)
    errors = []
    for k in range(4):
        fold = F.col("bucket") % 4 == k
        split = F.when(F.col("split") == "test", "test").when(fold, "fold").otherwise("train")
        run = fit_delay_model(rows.withColumn("split", split), reg_param=1.0, elastic_net=0.0)
        found = run.model.pipeline.transform(run.rows).filter("split = 'fold'")
        errors.append(found.agg(F.sqrt(F.avg(F.pow(F.col("ritardoArr") - F.col("prediction"), 2)))).first()[0])
    assert math.isclose(report[1.0, 0.0].cv_rmse, sum(errors) / 4, rel_tol=1e-6)
    best = min(report.values(), key=lambda r: r.cv_rmse)
    saved = DelayModel.load(latest_model(spark, scratch)).pipeline.transform(rows).filter("split = 'test'")
    error = saved.agg(F.sqrt(F.avg(F.pow(F.col("ritardoArr") - F.col("prediction"), 2)))).first()[0]
    assert math.isclose(error, best.test_rmse, rel_tol=1e-9)


def test_cluster_figures_equal_comparing_all_pairs(spark):
    from delaycast.operators.kmeans import cluster_figures

    points = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.5), (5.0, 5.0), (5.0, 6.0), (9.0, 0.0), (0.0, 0.0)]
    centres = [[0.3, 0.4], [5.0, 5.5], [9.0, 1.0], [100.0, 100.0]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    own = [min(range(4), key=lambda c: square(p, centres[c])) for p in points]
    got = {r.cluster: r for r in cluster_figures(spark.createDataFrame([(list(p),) for p in points], "point array<double>"), centres).collect()}
    for c in range(4):
        members = [i for i, x in enumerate(own) if x == c]
        assert got[c].size == len(members)
        assert math.isclose(got[c].cost, sum(square(points[i], centres[c]) for i in members), abs_tol=1e-9)
        values = []
        for i in members:
            others = [j for j in members if j != i]
            a = sum(square(points[i], points[j]) for j in others) / max(1, len(others))
            b = min(sum(square(points[i], points[j]) for j, x in enumerate(own) if x == o) / own.count(o) for o in set(own) - {c})
            values.append((b - a) / max(a, b) if others and a != b else 0.0)
        assert got[c].silhouette == (pytest.approx(sum(values) / len(values)) if members else None)


def test_nearest_station_equals_comparing_all_names(spark):
    from delaycast.operators.regions import nearest_stations

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    lower = lambda s: "".join(c.lower() if c.isascii() else c for c in s)
    stations = ["ROMA TERMINI", "ROMA OSTIENSE", "Roma-Termini", "ÈZE", "BARI", "ASTI", "Z", "PISA  C.LE", "NONE", "FORLÌ"]
    names = ["roma termini", "ROMA TERMIN", "èze", "ÈZÉ", "", "q", "wxq", "kkkkkkkkkkkkkkkkk", "ROMAOSTIENSE", "BAR", "ASTRI", "FORLI'", "𝔛Z", "PISA C.LE"]
    regions = spark.createDataFrame([(s, f"region of {s}") for s in stations], "station string, region string")
    got = {r.name: r for r in nearest_stations(spark.createDataFrame([(n,) for n in names], "name string"), regions).collect()}
    assert got.keys() == set(names)
    for name in names:
        distance, station = min((edits(lower(name), lower(s)), s) for s in stations)
        assert (got[name].distance, got[name].station, got[name].region) == (distance, station, f"region of {station}")
    assert nearest_stations(spark.createDataFrame([("x",)], "name string"), regions.limit(0)).count() == 0


def test_rows_of_each_week_come_from_one_reading_of_the_feed(spark, sf0001):
    runs, feed = (read_table(spark, sf0001, t) for t in ("history_runs", "feed_rows"))
    rows = retraining.WeeklyRows.prepare(runs, feed)
    for week in (dt.date(2024, 6, 3), dt.date(2024, 6, 17), dt.date(2024, 7, 22)):
        known = rows.known_by(week)
        assert not [x for x in known.inputFiles() if "feed_rows" in x]
        monday = (week - dt.date(1970, 1, 1)) // dt.timedelta(microseconds=1)
        want = retraining.rows_known_by(runs, feed, monday)
        assert sorted(map(str, known.collect())) == sorted(map(str, want.select(*known.columns).collect()))


def test_refresh_reads_the_feed_once_for_all_passes_of_a_fit(spark, scratch, sf0001, monkeypatch):
    fitted, fit = [], retraining.fit_on_all
    monkeypatch.setattr(retraining, "fit_on_all", lambda rows: fitted.append(rows) or fit(rows))
    retraining.delay_model_refresh(spark, sf0001, f"{scratch}/models")
    assert len(fitted) == 2 and not [x for rows in fitted for x in rows.inputFiles() if "feed_rows" in x or "history_runs" in x]
