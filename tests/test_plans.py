"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from delaycast.operators.regions import region_dimension
from delaycast.plans import feed, history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_first_sighting_reduces_in_each_task_before_the_shuffle(spark, sf001):
    plan = _plan(feed.first_row_per_train(spark, sf001))
    assert "partial_min_by" in plan and "Window" not in plan


def test_worst_runs_keep_top_rows_per_task(spark, sf001):
    plan = _plan(history.worst_trains_daily(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2


def test_distinct_counts_do_not_expand_rows(spark, sf001):
    for df in (history.station_delay_profile(spark, sf001), feed.unmatched_origins(spark, sf001)):
        plan = _plan(df)
        assert "Expand" not in plan and "partial_count(distinct" in plan


def test_corrections_are_one_hash_aggregation(spark, sf001):
    plan = _plan(feed.feed_corrections(spark, sf001))
    assert "ObjectHashAggregate" in plan and "Expand" not in plan and _shuffles(plan) == 1


def test_time_conversion_is_narrow_and_has_no_python(spark, sf001):
    plan = _plan(feed.feed_time_to_utc(spark, sf001))
    assert "Exchange" not in plan and "Python" not in plan
