"""Column functions on hand-written values, including the feed's odd text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from delaycast.functions import (
    decode_message,
    is_json_object,
    lenient_double,
    lenient_int,
    local_text_to_utc_iso,
    normalise_station,
    parse_iso_utc_hour,
    strict_int,
    utf16_order_key,
)

NUMBER_CASES = [
    # text, lenient int, strict int, lenient double
    (" 12 ", 12, None, 12.0),
    ("12.7", 12, None, 12.7),
    ("-0.9", 0, None, -0.9),
    (".5", 0, None, 0.5),
    ("1e2", None, None, 100.0),
    ("12A", None, None, None),
    ("", None, None, None),
    ("NaN", None, None, float("nan")),
    ("2147483648", None, None, 2147483648.0),
    ("007", 7, 7, 7.0),
    ("+5", 5, 5, 5.0),
    ("-12", -12, -12, -12.0),
    ("5.", 5, None, 5.0),
    ("1d", None, None, None),
    ("Infinity", None, None, None),
    ("2147483647", 2147483647, 2147483647, 2147483647.0),
    ("-2147483648", -2147483648, -2147483648, -2147483648.0),
    ("\t3\n", 3, None, 3.0),
    ("12\n", 12, None, 12.0),
    ("1 2", None, None, None),
    (None, None, None, None),
]


def test_number_conversions(spark):
    df = spark.createDataFrame([(c[0],) for c in NUMBER_CASES], "s string")
    got = df.select("s", lenient_int("s").alias("li"), strict_int("s").alias("si"), lenient_double("s").alias("ld")).collect()
    for (text, li, si, ld), row in zip(NUMBER_CASES, got):
        assert row.li == li, (text, row.li)
        assert row.si == si, (text, row.si)
        if ld is None:
            assert row.ld is None, (text, row.ld)
        elif math.isnan(ld):
            assert math.isnan(row.ld), text
        else:
            assert row.ld == ld, (text, row.ld)


TIME_CASES = [
    ("03/07/2024 08:05:00", "2024-07-03T06:05:00.000Z", "2024-07-03T06:05:00.000Z"),
    ("3/7/2024 8:05:00", "2024-07-03T06:05:00.000Z", "2024-07-03T06:05:00.000Z"),
    ("01/01/2024 01:00:00", "2023-12-31T23:00:00.000Z", "2024-01-01T00:00:00.000Z"),
    ("31/02/2024 08:05:00", None, None),
    ("29/02/2024 00:00:00", "2024-02-28T22:00:00.000Z", "2024-02-28T23:00:00.000Z"),
    ("03/07/2024 24:00:00", None, None),
    ("03/07/2024 08:05:60", None, None),
    ("003/07/2024 08:05:00", None, None),
    (" 03/07/2024 08:05:00", None, None),
    ("03/07/2024  08:05:00", None, None),
    ("2024-07-03 08:05:00", None, None),
    ("03/07/2024 08:05:00\n", None, None),
    ("", None, None),
    (None, None, None),
    # spring-forward gap: 02:30 does not exist and moves forward by the hour
    ("31/03/2024 02:30:00", "2024-03-31T00:30:00.000Z", "2024-03-31T01:30:00.000Z"),
    # repeated autumn hour: the earlier instant (summer time)
    ("27/10/2024 02:30:00", "2024-10-27T00:30:00.000Z", "2024-10-27T00:30:00.000Z"),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Rome", "America/New_York"])
def test_local_times_do_not_depend_on_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in TIME_CASES], "s string")
        got = df.select(
            local_text_to_utc_iso("s").alias("fixed"), local_text_to_utc_iso("s", "Europe/Rome").alias("zoned")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for (text, fixed, zoned), row in zip(TIME_CASES, got):
        assert (row.fixed, row.zoned) == (fixed, zoned), text


def test_iso_hour(spark):
    df = spark.createDataFrame([("2024-07-01T03:10:00.000Z",), ("2024-07-01T03:10:00Z",), ("x",), (None,)], "s string")
    got = [r[0] for r in df.select(F.date_format(parse_iso_utc_hour("s"), "yyyy-MM-dd HH:mm")).collect()]
    assert got == ["2024-07-01 03:00", None, None, None]


# Payloads are made up for the test: truncated, trailing, renamed and typed values.
PAYLOADS = [
    ('{"numTreno":"101","regione":"R","ritardoArr":5,"@timestamp":"t"}', True, ("101", "R", "5", "t")),
    ('{"numTreno":"101"} trailing', False, (None, None, None, None)),
    ('{"numTreno":"101","regione":"R"', False, (None, None, None, None)),
    ('keepalive', False, (None, None, None, None)),
    ('[{"numTreno":"101"}]', False, (None, None, None, None)),
    ('{"NumTreno":"101","@lt":"x"}', True, (None, None, None, None)),
    ('{"numTreno":null,"regione":true}', True, (None, "true", None, None)),
    ('{"numTreno":"1","extra":{"a":1}}', True, ("1", None, None, None)),
    ('', False, (None, None, None, None)),
    ('{"numTreno":"SÈLE"}', True, ("SÈLE", None, None, None)),
    # broken payloads made up for the test
    ('{"a":"1"}{"a":"2"}', False, (None, None, None, None)),
    ('{"a":"1"} x}', False, (None, None, None, None)),
    ('{"a":1},{"b":2}', False, (None, None, None, None)),
    ('{"a":1}],[{"b":2}', False, (None, None, None, None)),
    ("{'numTreno':'101'}", False, (None, None, None, None)),
    ('{"numTreno":"a\nb"}', False, (None, None, None, None)),
    ('{"numTreno":007}', False, (None, None, None, None)),
    ('{"numTreno":NaN}', False, (None, None, None, None)),
    ('null', False, (None, None, None, None)),
    ('{"numTreno":"1","numTreno":"2"}', True, ("2", None, None, None)),
    ('{"numTreno":12.70,"regione":1e2,"ritardoArr":-0}', True, ("12.70", "1e2", "-0", None)),
    ('{"x":[1,{"y":-2.5}],"numTreno":"a\\"1, 2"}', True, ('a"1, 2', None, None, None)),
]


def test_decode_message(spark):
    df = spark.createDataFrame([(bytearray(p.encode("utf-8")),) for p, _, _ in PAYLOADS], "value binary")
    msg = decode_message("value")
    got = df.select(
        is_json_object("value").alias("ok"),
        msg.getField("numTreno"),
        msg.getField("regione"),
        msg.getField("ritardoArr"),
        msg.getField("@timestamp"),
    ).collect()
    for (payload, ok, fields), row in zip(PAYLOADS, got):
        assert row[0] == ok, payload
        assert tuple(row[1:]) == fields, payload


def test_invalid_utf8_is_not_json(spark):
    df = spark.createDataFrame([(bytearray(b'{"numTreno":"\xff1"}'),)], "value binary")
    assert df.select(is_json_object("value")).first()[0] is False


def test_normalise_station(spark):
    names = ["  Borgo-San  Pietro ", "BORGO SAN PIETRO", "borgo san pietro", "NONE", "Città"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(normalise_station("s")).collect()]
    assert got == ["BORGO SAN PIETRO"] * 3 + ["NONE", "CITTÀ"]


def test_utf16_order_matches_java_string_order(spark):
    # U+FF5E sorts after U+1F600 by code point but before it in UTF-16 code units.
    labels = ["～", "\U0001f600", "a", "B", "è"]
    df = spark.createDataFrame([(x,) for x in labels], "s string")
    got = [r[0] for r in df.orderBy(utf16_order_key("s")).collect()]
    assert got == sorted(labels, key=lambda s: s.encode("utf-16-be"))
