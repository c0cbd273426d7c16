"""Streaming jobs over a feed split into files, stopped and restarted midway.

The feeds below are made up for the test: re-sends, corrections, late rows and
unusable lines spread over several arriving files.
"""

import datetime as dt
import os


from quadrant.operators import partitioning as P
from quadrant.sources import feeds
from quadrant.sources.tables import SCHEMAS
from quadrant.streaming import ratings as RS
from quadrant.streaming import trips as TS
from quadrant.streaming.common import run

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _trip(trip_id, pickup, point, fare, received_h):
    return (trip_id, "VX", "M1", pickup, None, 1, 1.0, point, None, fare, "cash",
            T0 + dt.timedelta(hours=received_h))


def _trip_rows():
    return [
        _trip(1, "2024-01-01 00:10:00", "(-73.99,40.75)", 10.0, 1),
        _trip(2, "2024-01-01 01:00:00", "(-73.98,40.76)", 11.0, 2),
        _trip(1, "2024-01-01 00:10:00", "(-73.99,40.75)", 10.0, 3),   # re-send
        _trip(3, "bad", "(-73.97,40.74)", 12.0, 4),
        _trip(2, "2024-01-01 01:00:00", "(-73.98,40.76)", 15.0, 5),   # correction
        _trip(4, "2024-01-01 02:00:00", "(,)", 9.0, 6),
        _trip(5, "2024-01-02 03:00:00", "(-73.99,40.75)", 8.0, 30),
        _trip(6, "2024-01-01 04:00:00", "(-73.99,40.75)", 8.0, 60),   # arrives 56 hours late
        _trip(7, "2024-01-05 04:00:00", "(-73.95,40.70)", 8.0, 100),
        _trip(5, "2024-01-02 03:00:00", "(-73.99,40.75)", 8.0, 101),  # re-send much later
    ]


def _write_feed(spark, rows, schema, folder, chunks, first=0):
    size = (len(rows) + chunks - 1) // chunks
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        if part:
            spark.createDataFrame(part, schema).coalesce(1).write.parquet(
                os.path.join(folder, f"part-{first + i:03d}"))


def _staged(scratch, name):
    return os.path.join(scratch, name, "*")


def test_trip_ingest_survives_restart(spark, scratch):
    rows = _trip_rows()
    feed = os.path.join(scratch, "feed")
    _write_feed(spark, rows[:5], SCHEMAS["trips"], feed, 2)
    root = os.path.join(scratch, "ingest")
    run(TS.start_trip_ingest(spark, os.path.join(feed, "*"), root))
    # more files arrive while the job is stopped; the restart resumes from its checkpoint
    _write_feed(spark, rows[5:], SCHEMAS["trips"], feed, 2, first=2)
    run(TS.start_trip_ingest(spark, os.path.join(feed, "*"), root))
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == 2
    got = {r.trip_id: r for r in TS.current_trips(spark, root).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}
    assert got[2].fare_amount == 15.0
    assert got[3].pickup_ts is None and got[4].x is None
    assert got[1].x == -73.99


def test_daily_cells_and_zones_count_first_rows_once(spark, scratch):
    rows = _trip_rows()
    feed = os.path.join(scratch, "feed")
    _write_feed(spark, rows, SCHEMAS["trips"], feed, 5)
    root = os.path.join(scratch, "daily")
    q = TS.start_daily_cell_counts(spark, os.path.join(feed, "*"), root)
    run(q)
    got = {(r.x, r.y, str(r.day)): r.n for r in TS.daily_cell_counts(spark, root).collect()}
    assert got == {(-7399, 4075, "2024-01-01"): 1, (-7398, 4075, "2024-01-01"): 1,
                   (-7399, 4075, "2024-01-02"): 1, (-7395, 4070, "2024-01-05"): 1}
    closed = spark.read.parquet(os.path.join(root, "closed"))
    assert {str(r.day) for r in closed.select("day").distinct().collect()} == {"2024-01-01", "2024-01-02"}
    zones = spark.createDataFrame([(1, "-74,40.7,-73.9,40.8", "z"), (2, "-74,40.7,-73.9,40.8", "twin"),
                                   (3, "0,0,1,1", "far")], "zone_id long, rectangle string, name string")
    zroot = os.path.join(scratch, "zones")
    run(TS.start_zone_counts(spark, os.path.join(feed, "*"), zones, zroot))
    counts = {r.rectangle: r.noOfPoints for r in TS.zone_counts(spark, zroot).collect()}
    assert counts == {"-74,40.7,-73.9,40.8": 2 * 6}


def _feed_rows():
    lines = ["1::10::4.5::100", "2::10::3::100", "1::10::4.5::100", "bad line", "3::11::5.5::100",
             "1::10::2::50", "4::12::0::100", "", "5::13::5::100", "2::10::3::100", "6::14::1.5::100"]
    return [(i + 1, s, T0 + dt.timedelta(minutes=i)) for i, s in enumerate(lines)]


def test_feed_routing_continues_the_rotation(spark, scratch):
    rows = _feed_rows()
    feed = os.path.join(scratch, "feed")
    _write_feed(spark, rows[:6], SCHEMAS["rating_feed"], feed, 2)
    root = os.path.join(scratch, "routing")
    run(RS.start_feed_routing(spark, os.path.join(feed, "*"), root, n=5))
    # the rotation continues after a restart with newly arrived files
    _write_feed(spark, rows[6:], SCHEMAS["rating_feed"], feed, 2, first=2)
    run(RS.start_feed_routing(spark, os.path.join(feed, "*"), root, n=5))
    got = sorted((r.line_id, r.range_part, r.rr_part) for r in RS.routed_lines(spark, root).collect())
    batch_df = spark.createDataFrame(rows, SCHEMAS["rating_feed"])
    accepted = feeds.accepted_ratings(batch_df).orderBy("line_id").collect()
    bounds = P.range_bounds(5)
    want = [(r.line_id, P.bucket_of(r.rating, bounds), j % 5) for j, r in enumerate(accepted)]
    assert got == want
    assert [w[0] for w in want] == [1, 2, 6, 7, 9, 11]


def test_rating_upsert_keeps_the_newest_rating(spark, scratch):
    rows = _feed_rows()
    feed = os.path.join(scratch, "feed")
    _write_feed(spark, rows, SCHEMAS["rating_feed"], feed, 3)
    root = os.path.join(scratch, "upsert")
    run(RS.start_rating_upsert(spark, os.path.join(feed, "*"), root))
    got = {(r.userid, r.movieid): r.rating for r in RS.current_ratings(spark, root).collect()}
    assert got == {(1, 10): 4.5, (2, 10): 3.0, (4, 12): 0.0, (5, 13): 5.0, (6, 14): 1.5}


def test_compaction_keeps_the_current_table(spark, scratch):
    from quadrant.operators.upsert import compact
    rows = _feed_rows()
    feed = os.path.join(scratch, "feed")
    _write_feed(spark, rows, SCHEMAS["rating_feed"], feed, 3)
    root = os.path.join(scratch, "upsert")
    run(RS.start_rating_upsert(spark, os.path.join(feed, "*"), root))
    before = sorted(tuple(r) for r in RS.current_ratings(spark, root).collect())
    compact(spark, os.path.join(root, "current"), ["userid", "movieid"], ["timestamp", "rating"])
    assert sorted(tuple(r) for r in RS.current_ratings(spark, root).collect()) == before
