"""Delay model, splits, scoring and clustering against independent computations."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.operators.features import REGRESSION_FEATURES
from delaycast.plans import clustering, feed, history, scoring
from delaycast.plans.training import score_training_rows, train_delay_model, training_report
from delaycast.sources.tables import read_table


def elastic_net(x: np.ndarray, y: np.ndarray, reg: float = 0.1, alpha: float = 0.5, sweeps: int = 2000):
    """Coordinate descent on standardised data (population deviations)."""
    mx, sx = x.mean(axis=0), x.std(axis=0)
    my, sy = y.mean(), y.std()
    live = sx > 0
    xs = (x[:, live] - mx[live]) / sx[live]
    ys = (y - my) / sy
    n = len(y)
    cov, cor = xs.T @ xs / n, xs.T @ ys / n
    lam = reg / sy
    w = np.zeros(live.sum())
    for _ in range(sweeps):
        old = w.copy()
        for j in range(len(w)):
            r = cor[j] - cov[j] @ w + cov[j, j] * w[j]
            w[j] = np.sign(r) * max(abs(r) - lam * alpha, 0.0) / (cov[j, j] + lam * (1 - alpha))
        if np.max(np.abs(w - old)) < 1e-14:
            break
    beta = np.zeros(x.shape[1])
    beta[live] = w * sy / sx[live]
    return my - beta @ mx, beta


@pytest.fixture(scope="module")
def run(spark, sf001):
    return train_delay_model(read_table(spark, sf001, "history_runs"))


def test_coefficients_match_coordinate_descent(run):
    train = score_training_rows(run).filter(F.col("split") == "train")
    rows = train.select(*REGRESSION_FEATURES, "ritardoArr").collect()
    x = np.array([[float(r[c]) for c in REGRESSION_FEATURES] for r in rows])
    y = np.array([float(r.ritardoArr) for r in rows])
    b, beta = elastic_net(x, y)
    got = dict(run.model.terms())
    assert math.isclose(got["intercept"], b, rel_tol=1e-4, abs_tol=1e-6)
    for name, value in zip(REGRESSION_FEATURES, beta):
        assert math.isclose(got[name], value, rel_tol=1e-4, abs_tol=1e-6), name


def test_training_report_matches_predictions(run):
    report = training_report(run).first()
    rows = score_training_rows(run).select("split", "ritardoArr", "prediction").collect()
    test = [(r.ritardoArr - r.prediction) ** 2 for r in rows if r.split == "test"]
    assert report.rows == len(rows) and report.test_rows == len(test)
    assert math.isclose(report.rmse, math.sqrt(sum(test) / len(test)), rel_tol=1e-9)


def test_keyed_split_formula(spark, sf001):
    for r in history.train_test_split_keyed(spark, sf001).collect():
        d = int(re.search(r"[0-9]{8}", r.source_file).group(0))
        bucket = ((r.line_no * 2654435761 + d * 40503) % 4294967296) % 100
        assert r.bucket == bucket and r.split == ("train" if bucket < 80 else "test")


def test_random_split_share(spark, sf001):
    rows = history.train_test_split_random(spark, sf001).collect()
    n = len(rows)
    share = sum(r.split == "train" for r in rows) / n
    assert abs(share - 0.8) <= 4 / math.sqrt(n)
    assert {r.split for r in rows} == {"train", "test"}


def test_model_roundtrip(spark, sf001):
    r = history.model_save_load_roundtrip(spark, sf001).first()
    assert r.mismatches == 0 and r.terms_equal and r.rows_scored > 0


def test_index_apply_strict_fails_on_unseen_label(spark, sf001, run):
    indexer = run.model.pipeline.stages[0]
    bad = spark.createDataFrame([("NOWHERE", "NOWHERE", "REG")], "stazPart string, stazArr string, categoria string")
    with pytest.raises(Exception):
        indexer.transform(bad).collect()


def test_label_index_matches_model_labels(spark, sf001, run):
    table = history.station_index_fit(spark, sf001).collect()
    indexer = run.model.pipeline.stages[0]
    for col, labels in zip(["stazPart", "stazArr", "categoria"], indexer.labelsArray):
        mine = sorted((r for r in table if r.column_name == col), key=lambda r: r.idx)
        assert [r.label for r in mine] == list(labels)


# Messages are made up for the test.
def _msg(**kw):
    base = {
        "categoria": "REG", "numTreno": "101", "stazPart": "NOWHERE-A", "oraPart": "2024-07-01T03:10:00.000Z",
        "ritardoPart": "5", "stazArr": "NOWHERE-B", "regione": "R", "oraArr": "2024-07-01T04:10:00.000Z",
        "ritardoArr": "4",
    }
    base.update(kw)
    import json

    return json.dumps({k: v for k, v in base.items() if v is not ...})


SCORING_CASES = [
    ("plain", _msg(), True),
    ("bad train", _msg(numTreno="12A"), False),
    ("empty dep delay", _msg(ritardoPart=""), False),
    ("padded train", _msg(numTreno="007"), True),
    ("fractions", _msg(ritardoPart="12.7", ritardoArr="12.7"), True),
    ("empty arrival delay", _msg(ritardoArr=""), True),
    ("missing arrival delay", _msg(ritardoArr=...), False),
    ("null region", _msg(regione=None), False),
    ("truncated", _msg()[:40], False),
]


def test_scoring_rules(spark, run):
    rows = [(0, i, bytearray(p.encode())) for i, (_, p, _) in enumerate(SCORING_CASES)]
    records = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    out = {r.offset: r for r in scoring.score_records(records, run.model).collect()}
    for i, (name, _, kept) in enumerate(SCORING_CASES):
        assert (i in out) == kept, name
    assert (out[3].numTreno, out[3].Id_treno) == (7.0, "007")
    assert (out[4].ritardoPart, out[4].ritardoArr) == (12.0, 12.7)
    assert out[5].ritardoArr is None
    terms = dict(run.model.terms())
    labels = run.model.pipeline.stages[0].labelsArray
    x = [101.0, 5.0, len(labels[0]), len(labels[1]), 0.0]
    expected = terms["intercept"] + sum(terms[n] * v for n, v in zip(REGRESSION_FEATURES, x))
    assert math.isclose(out[0].prediction, expected, rel_tol=1e-9)


def test_scoring_plan_has_no_shuffle_and_no_python(spark, sf001, run):
    scored = scoring.score_records(read_table(spark, sf001, "topic_messages"), run.model)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quarantine_and_scoring_partition_the_topic(spark, sf001, run):
    topic = read_table(spark, sf001, "topic_messages")
    from delaycast.operators.messages import quarantine_reasons

    scored = scoring.score_records(topic, run.model).select("partition", "offset")
    bad = quarantine_reasons(topic).select("partition", "offset")
    assert scored.count() + bad.count() == topic.count()
    assert scored.join(bad, ["partition", "offset"]).count() == 0


def test_kmeans_invariants(spark, sf001):
    rows = clustering.clustering_rows(read_table(spark, sf001, "history_runs"))
    model = clustering.fit_clustering(rows)
    centres = np.array(model.centres())
    out = model.pipeline.transform(rows).select("scaledFeatures", "cluster").collect()
    assert len(out) == rows.count()
    for r in out:
        d = ((centres - np.array(r.scaledFeatures.toArray())) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-9


def test_kmeans_recovers_separated_groups(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.linalg import Vectors

    rng = np.random.default_rng(7)
    pts = [(Vectors.dense(rng.normal(0, 0.1, 5)), 0) for _ in range(200)] + [
        (Vectors.dense(rng.normal(10, 0.1, 5)), 1) for _ in range(200)
    ]
    df = spark.createDataFrame(pts, ["scaledFeatures", "group"])
    model = KMeans(featuresCol="scaledFeatures", predictionCol="cluster", k=2, seed=1, maxIter=100).fit(df)
    pairs = {(r.group, r.cluster) for r in model.transform(df).select("group", "cluster").collect()}
    assert len(pairs) == 2 and len({c for _, c in pairs}) == 2


def test_cluster_sizes_sum(spark, sf001):
    sizes = clustering.cluster_sizes_fixed(spark, sf001).collect()
    n = clustering.clustering_rows(read_table(spark, sf001, "history_runs")).count()
    assert sum(r["count"] for r in sizes) == n


def test_feature_scale_is_sample_deviation(spark, sf001):
    from delaycast.operators.features import CLUSTER_FEATURES

    got = {r.feature: r.std for r in clustering.feature_scale(spark, sf001).collect()}
    table = clustering.clustering_index_fit(spark, sf001).collect()
    index = {(r.column_name, r.label): r.idx for r in table}
    rows = clustering.clustering_rows(read_table(spark, sf001, "history_runs")).collect()
    values = {
        "numTreno": [r.numTreno for r in rows],
        "ritardoArr": [r.ritardoArr for r in rows],
        "ritardoPart": [r.ritardoPart for r in rows],
        "stazPart_idx": [index[("stazPart", r.stazPart)] for r in rows],
        "stazArr_idx": [index[("stazArr", r.stazArr)] for r in rows],
    }
    assert list(got) == CLUSTER_FEATURES
    for name, v in values.items():
        assert math.isclose(got[name], np.array(v, dtype=float).std(ddof=1), rel_tol=1e-9), name


def test_percentiles_within_rank_error(spark, sf001):
    typed = history.history_read_typed(spark, sf001).filter(F.col("categoria").isNotNull() & F.col("ritardoArr").isNotNull())
    values = {}
    for r in typed.select("categoria", "ritardoArr").collect():
        values.setdefault(r.categoria, []).append(r.ritardoArr)
    for r in history.delay_percentiles_by_category(spark, sf001).collect():
        v = sorted(values[r.categoria])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(x < got for x in v) + 1
            hi = sum(x <= got for x in v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.categoria, q)


def test_distinct_trains_within_five_percent(spark, sf001):
    exact = {
        r.regione: r.n
        for r in feed.attach_region(spark, sf001)
        .join(read_table(spark, sf001, "feed_rows").select("poll_id", "line_no", "numTreno", "categoria"), ["poll_id", "line_no"])
        .filter(F.col("numTreno").isNotNull() & (F.col("categoria") != "categoria"))
        .groupBy("regione")
        .agg(F.count_distinct("numTreno").alias("n"))
        .collect()
    }
    for r in feed.distinct_trains_by_region(spark, sf001).collect():
        assert abs(r.trains - exact[r.regione]) <= 0.05 * exact[r.regione], r.regione


def test_kmeans_report_costs_sum_to_training_cost(spark, sf001):
    report = clustering.kmeans_fit(spark, sf001).collect()
    model = clustering.fit_clustering(clustering.clustering_rows(read_table(spark, sf001, "history_runs")))
    assert sum(r.size for r in report) == sum(model.kmeans.summary.clusterSizes)
    assert math.isclose(sum(r.cost for r in report), model.kmeans.summary.trainingCost, rel_tol=1e-6)
