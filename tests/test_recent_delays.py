"""The delay of trains that have just reached a run's origin, against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.functions.times import local_epoch_seconds
from delaycast.operators.features import REGRESSION_FEATURES, REGRESSION_LABELS, training_rows
from delaycast.operators.indexing import fit_indexer
from delaycast.operators.recent_delays import add_recent_delay
from delaycast.operators.split import keyed_split
from delaycast.plans.history import delay_model_recent_delays
from delaycast.sources.history import history_typed
from delaycast.sources.tables import read_table
from test_models import elastic_net

RUN = "id int, stazPart string, stazArr string, departure long, due long, ritardoArr int"


def _recent(runs) -> dict:
    """For each run's id, the trains that count and their mean delay."""
    out = {}
    for i, origin, _, leaves, _, _ in runs:
        late = [
            d for _, _, to, _, due, d in runs
            if None not in (origin, leaves, due) and to == origin and 0 <= leaves - due - 60 * d <= 3600
        ]
        out[i] = (len(late), sum(late) / len(late) if late else 0.0)
    return out


def test_recent_delay_equals_comparing_all_pairs(spark):
    # invented runs: few places and times, so that many meet at the ends of the hour
    draw = random.Random(5)
    runs = [
        (i, draw.choice(["A", "B", "", None]), draw.choice(["A", "B", "", None]), *(draw.choice([None, *range(-7200, 14400, 600)]) for _ in "ab"), draw.randint(-20, 90))
        for i in range(400)
    ]
    runs += [(400 + i, *runs[i][1:]) for i in range(40)]
    found = add_recent_delay(spark.createDataFrame(runs, RUN).repartition(3)).collect()
    assert len(found) == len(runs)
    expected = _recent(runs)
    assert {x.id: (x.recent_trains, pytest.approx(x.recent)) for x in found} == expected
    assert sum(n > 0 for n, _ in expected.values()) > 50
    assert add_recent_delay(spark.createDataFrame([], RUN)).count() == 0


def test_both_models_equal_coordinate_descent(spark, sf0001):
    rows = keyed_split(training_rows(history_typed(read_table(spark, sf0001, "history_runs")), "oraPart", "oraArr"))
    rows = fit_indexer(rows, REGRESSION_LABELS).transform(rows)
    rows = rows.select("*", local_epoch_seconds("oraPart").alias("departure"), local_epoch_seconds("oraArr").alias("due"))
    rows = rows.filter(F.col("departure").isNotNull()).collect()
    near = _recent([(i, x.stazPart, x.stazArr, x.departure, x.due, x.ritardoArr) for i, x in enumerate(rows)])
    x = np.array([[*(float(r[c]) for c in REGRESSION_FEATURES), near[i][1]] for i, r in enumerate(rows)])
    y, train = np.array([float(r.ritardoArr) for r in rows]), np.array([r.split == "train" for r in rows])
    report = {r.model: r for r in delay_model_recent_delays(spark, sf0001).collect()}
    for name, width in (("base", 5), ("recent", 6)):
        start, weights = elastic_net(x[train, :width], y[train])
        square = (y - start - x[:, :width] @ weights) ** 2
        got = report[name]
        assert (got.rows, got.informed_rows) == (len(rows), sum(n > 0 for n, _ in near.values()))
        assert [got.train_rmse, got.test_rmse] == pytest.approx([square[train].mean() ** 0.5, square[~train].mean() ** 0.5], rel=1e-4)
    assert report["base"].recent_coef is None
    assert report["recent"].recent_coef == pytest.approx(weights[-1], rel=1e-4, abs=1e-6)
