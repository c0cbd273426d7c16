"""Merging several feeds into one stored table, and appending to stored layouts."""

import datetime
import os

from quadrant.operators.upsert import append_changes, compact, read_current
from quadrant.plans import fragments, movies, trips
from quadrant.sources.tables import SCHEMAS

NOON = datetime.datetime(2024, 1, 1, 12)


def _folder(spark, root, name, **tables):
    folder = os.path.join(root, name)
    for table, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def _trip(trip_id, hours, fare):
    return (trip_id, "VX", "cab", None, None, 1, 1.0, None, None, fare, None, NOON + datetime.timedelta(hours=hours))


def test_versions_add_up_over_feeds(spark, scratch):
    first = _folder(spark, scratch, "first", trips=[_trip(1, 0, 5.0), _trip(1, 0, 5.0), _trip(2, 0, 7.0)])
    second = _folder(spark, scratch, "second", trips=[_trip(1, 1, 6.0), _trip(1, 0, 5.0), _trip(3, 0, 8.0)])
    for folder in (first, second, second, first):
        merged = trips.trip_latest_versions(spark, folder, os.path.join(scratch, "trips"))
    assert {r.trip_id: (r.fare_amount, r.versions) for r in merged.collect()} == {1: (6.0, 2), 2: (7.0, 1), 3: (8.0, 1)}


def test_copies_add_up_over_feeds(spark, scratch):
    first = _folder(spark, scratch, "first", ratings=[(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 2, None, 5)])
    second = _folder(spark, scratch, "second", ratings=[(1, 1, 2.0, 15), (2, 1, 1.0, 1)])
    for folder in (first, second, second):
        merged = movies.rating_dedupe_latest(spark, folder, os.path.join(scratch, "ratings"))
    assert {(r.userid, r.movieid): (r.rating, r.copies) for r in merged.collect()} == {(1, 1): (4.0, 3), (2, 1): (1.0, 1)}


def test_batches_after_a_compaction_count(spark, scratch):
    path, schema = os.path.join(scratch, "table"), "k long, at long, v string"
    batches = [[(1, 1, "a"), (2, 1, "b")], [(1, 2, "c")], [(2, 2, "d"), (3, 1, "e")]]
    for number, rows in enumerate(batches):
        append_changes(spark.createDataFrame(rows, schema), path, number, ["k"], ["at"])
        compact(spark, path, ["k"], ["at"])
        compact(spark, path, ["k"], ["at"])
    append_changes(spark.createDataFrame([(3, 2, "f")], schema), path, 3, ["k"], ["at"])
    assert {r.k: r.v for r in read_current(spark, path, ["k"], ["at"]).collect()} == {1: "c", 2: "d", 3: "f"}


def test_two_inserts_keep_both_sets_of_rows(spark, scratch):
    ratings = [(u, 1, u % 6 / 1.0, u) for u in range(12)]
    feeds = [[(1, "50::1::0.5::7", NOON)], [(1, "51::1::4.5::7", NOON), (2, "52::1::0.5::7", NOON)]]
    folders = [_folder(spark, scratch, f"feed{i}", ratings=ratings, rating_feed=rows) for i, rows in enumerate(feeds)]
    root = os.path.join(scratch, "layouts")
    for folder in folders:
        fragments.range_insert(spark, folder, root).collect()
        dealt = fragments.round_robin_insert(spark, folder, root).collect()
    assert sorted(r.partition_id for r in dealt) == [3, 4]  # 12 stored and 1 inserted before
    before = sorted(os.listdir(os.path.join(root, "range")))
    found = {r.userid for r in fragments.point_query(spark, folders[0], 0.5, root).collect()}
    assert found == {50, 52}
    assert sorted(os.listdir(os.path.join(root, "range"))) == before
    assert sum(r.row_count for r in fragments.partition_summary(spark, folders[0], root=root).collect()) == 30
