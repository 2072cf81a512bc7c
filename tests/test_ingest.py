"""Ingest rules on hand-built snapshots: first sighting wins, bad rows use up keys."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from delaycast.operators import dedup
from delaycast.operators.dedup import first_row_per_train, near_first_sighting
from delaycast.operators.feed_quality import feed_corrections, late_reported_runs, snapshot_growth
from delaycast.operators.regions import RegionMapError, attach_region, region_dimension, spelling_variants
from delaycast.plans import feed as feed_jobs
from delaycast.plans import ingest
from delaycast.plans.ingest import DAILY_KEY, TRAIN_KEY, first_per_key, ingest_messages, publishable
from delaycast.schemas import FEED_FIELDS
from delaycast.sources.feed import snapshot_lines

SCHEMA = "poll_id bigint, polled_at timestamp, feed_day date, line_no int, " + ", ".join(
    f"{f} string" for f in FEED_FIELDS
)
HEADER = tuple(FEED_FIELDS)
D1, D2 = dt.date(2024, 7, 3), dt.date(2024, 7, 4)
T1, T2, T3 = dt.datetime(2024, 7, 3, 8), dt.datetime(2024, 7, 3, 10), dt.datetime(2024, 7, 4, 8)


def run(train, dep="03/07/2024 08:05:00", arr="03/07/2024 09:10:00", origin="ALPHA", delay="5"):
    return ("REG", train, origin, dep, "3", "BETA", arr, delay, "", None)


ROWS = [
    (0, T1, D1, 0, *HEADER),
    (0, T1, D1, 1, *run("101")),
    (0, T1, D1, 2, *run("101", delay="9")),  # same train later in the snapshot
    (0, T1, D1, 3, *run("7")),
    (0, T1, D1, 4, *run("007", dep="3/7/2024 8:05:00")),  # padded twin, unpadded time
    (0, T1, D1, 5, *run("102", dep="31/02/2024 08:05:00")),  # impossible date uses up 102
    (0, T1, D1, 6, *([None] * 10)),  # blank line
    (0, T1, D1, 7, *run("103", origin="GAMMA")),  # origin not in the map
    (0, T1, D1, 8, *run("104", arr="")),  # cancelled: no arrival
    (1, T2, D1, 1, *run("101", delay="6")),  # correction in a later snapshot
    (1, T2, D1, 2, *run("102")),  # good time now, but the key is used up
    (1, T2, D1, 3, *run("105", delay="")),  # empty arrival delay is sent as ""
    (2, T3, D2, 1, *run("101", dep="04/07/2024 08:05:00", arr="04/07/2024 09:10:00")),  # next day
]
REGIONS = [("ALPHA", "NORD"), ("BETA", "SUD"), ("NONE", "X"), ("null", "Y")]


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture()
def dim(spark):
    return region_dimension(spark.createDataFrame(REGIONS, "station string, region string"))


def test_first_sighting_wins(feed, dim):
    out = {r.numTreno: r for r in ingest_messages(feed, dim).collect()}
    assert set(out) == {"101", "7", "007", "103", "105"}
    assert out["101"].ritardoArr == "5"
    assert out["101"].oraPart == "2024-07-03T06:05:00.000Z"
    assert out["007"].oraPart == "2024-07-03T06:05:00.000Z"
    assert out["103"].regione == "unkown" and out["101"].regione == "NORD"
    assert out["105"].ritardoArr == "" and out["101"].variazioni == ""


def test_daily_key_sends_each_day(feed, dim):
    out = {(r.feed_day, r.numTreno) for r in ingest_messages(feed, dim, DAILY_KEY).collect()}
    assert (D2, "101") in out and (D1, "101") in out and (D1, "102") not in out


def test_published_messages_have_eleven_text_keys(feed, dim):
    for row in publishable(ingest_messages(feed, dim)).collect():
        msg = json.loads(row.value)
        assert list(msg) == [
            "categoria", "numTreno", "stazPart", "oraPart", "ritardoPart", "stazArr",
            "regione", "oraArr", "ritardoArr", "provvedimenti", "variazioni",
        ]
        assert all(isinstance(v, str) for v in msg.values()) and msg["numTreno"] == row.numTreno


def test_first_row_per_train_counts_sightings(feed):
    out = {r.numTreno: r for r in first_row_per_train(feed).collect()}
    assert (out["101"].poll_id, out["101"].line_no, out["101"].sightings) == (0, 1, 4)
    assert out["numTreno"].line_no == 0


def test_snapshot_lines_pads_and_drops_blank(feed):
    rows = snapshot_lines(feed).collect()
    assert len(rows) == len(ROWS) - 1
    assert all(r.variazioni == "" for r in rows if r.line_no != 0)


def test_attach_region_keeps_rows_and_exact_names(spark, dim):
    lines = spark.createDataFrame([("ALPHA",), ("alpha",), ("NONE",), ("null",), (None,)], "stazPart string")
    got = [r.regione for r in attach_region(lines, dim).orderBy(F.col("stazPart").asc_nulls_last()).collect()]
    assert got == ["NORD", "X", "unkown", "Y", "unkown"]


def test_stored_region_map_is_broadcast(spark, sf0001):
    plan = feed_jobs.attach_region(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_repeated_station_is_rejected(spark):
    regions = spark.createDataFrame([("ALPHA", "NORD"), ("ALPHA", "SUD")], "station string, region string")
    with pytest.raises(RegionMapError):
        region_dimension(regions)


def test_spelling_variants(spark):
    regions = spark.createDataFrame(
        [("SAN-PIETRO", "A"), ("San  Pietro", "B"), ("SAN PIETRO ", "A"), ("OTHER", "A")], "station string, region string"
    )
    rows = spelling_variants(regions).collect()
    assert len(rows) == 1
    assert (rows[0].norm_station, rows[0].entries, rows[0].regions) == ("SAN PIETRO", 3, 2)
    assert rows[0].stations == sorted(["SAN-PIETRO", "San  Pietro", "SAN PIETRO "])


def test_corrections_growth_and_late_runs(feed):
    corr = {r.numTreno: r for r in feed_corrections(feed).collect()}
    assert (corr["101"].first_value, corr["101"].last_value, corr["101"].values, corr["101"].polls) == ("5", "6", 3, 2)
    growth = {r.poll_id: r for r in snapshot_growth(feed).collect()}
    assert (growth[0].lines, growth[0].blank, growth[0].headers) == (9, 1, 1)
    assert (growth[0].new_trains, growth[1].new_trains, growth[2].new_trains) == (7, 1, 0)
    assert growth[2].new_trains_day == 1
    late = late_reported_runs(feed).collect()
    assert late == []


def test_zoned_ingest_follows_winter_time(spark, dim):
    winter = [(0, T1, D1, 1, *run("201", dep="15/01/2024 08:05:00", arr="15/01/2024 09:10:00"))]
    feed = spark.createDataFrame(winter, SCHEMA)
    fixed = ingest_messages(feed, dim).first()
    zoned = ingest_messages(feed, dim, zone="Europe/Rome").first()
    assert (fixed.oraPart, zoned.oraPart) == ("2024-01-15T06:05:00.000Z", "2024-01-15T07:05:00.000Z")


def test_large_map_falls_back_to_a_shuffled_join(spark, feed):
    regions = spark.createDataFrame(REGIONS, "station string, region string")
    small = sorted(map(tuple, ingest_messages(feed, region_dimension(regions)).collect()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = sorted(map(tuple, ingest_messages(feed, region_dimension(regions)).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert small == large


def test_late_reported_run(spark, dim):
    rows = [
        (0, T1, D1, 1, *run("301", dep="03/07/2024 08:05:00")),
        (2, T3, D2, 1, *run("302", dep="03/07/2024 23:50:00", arr="04/07/2024 00:40:00")),
        (2, T3, D2, 2, *run("301", dep="03/07/2024 08:05:00")),
    ]
    late = late_reported_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.numTreno, r.dep_date, r.first_feed_day, r.days_late) for r in late] == [("302", D1, D2, 1)]


def test_unmatched_origins_counts(spark, feed, dim):
    from delaycast.operators.regions import unmatched_origins

    got = {r.stazPart: (r.line_count, r.trains) for r in unmatched_origins(feed, dim).collect()}
    assert got == {"GAMMA": (1, 1)}


def test_type_inference_on_lines(spark):
    from delaycast.sources.history import history_inferred

    cols = "source_file string, line_no int, " + ", ".join(f"{f} string" for f in FEED_FIELDS)
    lines = [
        ("f", 0, *HEADER),
        ("f", 1, "REG", "101", "A", "03/07/2024 08:05:00", "3", "B", "03/07/2024 09:10:00", "5", "", ""),
        ("f", 2, "IC", "12A", "A", "03/07/2024 08:05:00", "4000000000", "B", "", "5.5", "", "true"),
    ]
    df = history_inferred(spark.createDataFrame(lines, cols))
    types = dict(df.dtypes)
    assert (types["numTreno"], types["ritardoPart"], types["ritardoArr"], types["variazioni"]) == (
        "string", "bigint", "double", "boolean",
    )
    assert df.count() == 2


def test_later_sightings_are_dropped_before_text_is_aggregated(spark, monkeypatch):
    polls = [(p, T1 + dt.timedelta(hours=p), D1, i, *run(str(i), delay=str(p))) for p in range(20) for i in range(50)]
    feed = spark.createDataFrame(polls, SCHEMA)
    assert sorted((r.poll_id, r.line_no) for r in near_first_sighting(feed, TRAIN_KEY).collect()) == [(0, i) for i in range(50)]
    monkeypatch.setattr(dedup, "FILTER_BITS", 64)  # so crowded that most rows pass
    assert near_first_sighting(feed, TRAIN_KEY).count() > 500
    assert {(r.numTreno, r.ritardoArr) for r in first_per_key(feed).collect()} == {(str(i), "0") for i in range(50)}


def test_later_sightings_of_a_day_are_dropped_before_text_is_aggregated(spark):
    polls = [(p, T1 + dt.timedelta(hours=12 * p), D1 + dt.timedelta(p // 2), i, *run(str(i))) for p in range(8) for i in range(9)]
    feed = spark.createDataFrame(polls, SCHEMA)
    kept = near_first_sighting(feed, DAILY_KEY).collect()
    assert sorted((r.poll_id, r.line_no) for r in kept) == [(p, i) for p in (0, 2, 4, 6) for i in range(9)]


def test_publishing_aggregates_text_of_first_sightings_only(spark, scratch, monkeypatch):
    polls = [(p, T1 + dt.timedelta(hours=p), D1, i, *run(str(i))) for p in range(8) for i in range(9)]
    spark.createDataFrame(polls, SCHEMA).write.parquet(f"{scratch}/feed_rows.parquet")
    spark.createDataFrame(REGIONS, "station string, region string").write.parquet(f"{scratch}/station_regions.parquet")
    sizes, first_rows = [], ingest.first_rows
    monkeypatch.setattr(ingest, "first_rows", lambda rows, *a: sizes.append(rows.count()) or first_rows(rows, *a))
    assert ingest.feed_publish_topic(spark, scratch).count() == 9 and sizes == [9]


def test_rows_are_dealt_out_by_key_before_their_text_is_sorted(feed):
    for keys in (TRAIN_KEY, DAILY_KEY):
        plan = first_per_key(feed, keys)._jdf.queryExecution().executedPlan().toString()
        first_sort = plan[plan.rindex("SortAggregate"):plan.rindex("Join")]
        assert "Exchange hashpartitioning(" in first_sort


def test_rows_are_dealt_out_without_holding_them(spark, feed):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "600")
    try:
        plan = first_per_key(feed)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert ", 200), REPARTITION_BY_NUM" in plan[plan.rindex("SortAggregate"):plan.rindex("Join")]
