"""Strict parsing of the raw text fields (all inputs below are made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from quadrant.functions.parsing import finite_number, wall_clock_time, whole_number
from quadrant.sources import feeds, trips


def test_numbers(spark):
    df = spark.createDataFrame([(s,) for s in ["4", "4.0", "-0.5", ".5", "1e3", "NaN", "4,5", "3.5.1",
                                               "4.5d", " 4 ", "", None, "1e999", "0x10"]], "s string")
    got = {r.s: r.v for r in df.select("s", finite_number("s").alias("v")).collect()}
    assert got["4"] == 4.0 and got["-0.5"] == -0.5 and got[".5"] == 0.5 and got["1e3"] == 1000.0
    for bad in ["NaN", "4,5", "3.5.1", "4.5d", " 4 ", "", None, "1e999", "0x10"]:
        assert got[bad] is None, bad
    whole = {r.s: r.v for r in df.select("s", whole_number("s").alias("v")).collect()}
    assert whole["4"] == 4 and whole["4.0"] is None and whole["-0.5"] is None


def test_wall_clock_time(spark):
    rows = ["2024-01-05 23:59:59", " 2024-01-05 10:00:00\r", "2024-02-30 10:00:00", "2024-01-05T10:00:00",
            "2024-01-05 24:00:00", "2024-01-05 10:00:60", "N/A", "", None, "2024-1-5 10:00:00"]
    df = spark.createDataFrame([(s,) for s in rows], "s string")
    got = [r.t for r in df.select(wall_clock_time("s").alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 1, 5, 23, 59, 59)
    assert got[1] == dt.datetime(2024, 1, 5, 10, 0, 0)
    assert all(v is None for v in got[2:])


def test_feed_reasons(spark):
    # made-up feed lines, one per failure reason
    lines = [(1, "1::10::4.5::1700000000"), (2, "  2::10::4.00::1700000001 \r"), (3, ""), (4, None),
             (5, "2:1:4.5:1700000002"), (6, "1::10::4.5::1700000000::extra"), (7, "u1::10::4::1700000003"),
             (8, "1::10::NaN::1700000004"), (9, "1::10::5.5::1700000005"), (10, "1::10::4.5::1700000000"),
             (11, "1::10::::1700000006")]
    feed = spark.createDataFrame([(i, s, dt.datetime(2024, 1, 1)) for i, s in lines],
                                 "line_id long, line string, received_at timestamp")
    reasons = {r.line_id: r.reason for r in feeds.rating_feed_quarantine(feed).collect()}
    assert reasons == {3: "empty", 4: "empty", 5: "field_count", 6: "field_count", 7: "bad_number",
                       8: "bad_number", 9: "out_of_range", 10: "resent", 11: "bad_number"}
    loaded = {r.line_id: r for r in feeds.load_ratings(feed).collect()}
    assert set(loaded) == {1, 2, 9, 10}
    assert loaded[2].rating == 4.0 and loaded[2].userid == 2
    assert {r.line_id for r in feeds.accepted_ratings(feed).collect()} == {1, 2}


def test_latest_trip_versions(spark):
    # made-up trip rows: a re-send, a correction and an unusable latest version
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    rows = [(1, "2024-01-01 00:00:01", "(-73.9,40.7)", 10.0, t0),
            (1, "2024-01-01 00:00:01", "(-73.9,40.7)", 12.0, t0 + dt.timedelta(hours=1)),
            (1, "2024-01-01 00:00:01", "(-73.9,40.7)", 12.0, t0 + dt.timedelta(hours=1)),
            (2, "2024-01-01 00:00:02", "(-73.9,40.7)", 10.0, t0),
            (2, "N/A", "(-73.9,40.7)", 10.0, t0 + dt.timedelta(hours=2)),
            (3, "2024-01-01 00:00:03", "(,)", 10.0, t0)]
    df = spark.createDataFrame(rows, "trip_id long, pickup_time string, pickup_point string, "
                                     "fare_amount double, received_at timestamp")
    for c in trips.TRIP_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string" if c not in ("passenger_count", "trip_distance") else
                                        ("int" if c == "passenger_count" else "double")))
    df = df.select(*trips.TRIP_COLUMNS)
    latest = {r.trip_id: r for r in trips.trip_latest_versions(df).collect()}
    assert latest[1].fare_amount == 12.0 and latest[1].versions == 2
    assert latest[2].versions == 2
    assert {r.trip_id for r in trips.load_trips(df).collect()} == {1}
    q = {r.reason: r.trips for r in trips.trip_quarantine(df).collect()}
    assert q == {"ok": 1, "bad_time": 1, "bad_point": 1}
