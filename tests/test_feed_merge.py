import datetime as dt

from quadrant.operators.feed_merge import LATEST, PAIR, merge_feed
from quadrant.operators.upsert import append_changes, read_current
from quadrant.plans.movies import movie_db_feed_merge
from quadrant.plans.movies_sql import MOVIE_DB_FEED_MERGE_SQL
from tests.compare import compare

# ratings and lines made up for the test
STORED = [(1, 10, 4.0, 100), (2, 10, 2.0, 100), (1, 20, 3.0, 100), (2, 30, 1.0, 100)]
LINES = ["1::10::5::200", "2::10::0.5::99", "3::10::1::50", "3::10::3::50", "1::20::3::100", "3::40::2.5::7", "1::10::5::200",
         "9::10::4::300", "1::99::4::300", "1::10::7::300", "1::10::4", "one::10::4::300", " ", None]


def _merge(spark, store, lines, batch_id):
    feed = spark.createDataFrame([(i, line, dt.datetime(2024, 1, 1)) for i, line in enumerate(lines)],
                                 "line_id long, line string, received_at timestamp")
    users = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "userid long")
    movies = spark.createDataFrame([(10,), (20,), (30,), (40,)], "movieid long")
    return {r[0]: tuple(r[1:]) for r in merge_feed(feed, users, movies, store, batch_id).collect()}


def _current(spark, store):
    return sorted(tuple(r) for r in read_current(spark, store, PAIR, LATEST).select("userid", "movieid", "rating", "timestamp").collect())


def test_a_feed_moves_the_movies_it_names(spark, scratch):
    append_changes(spark.createDataFrame(STORED, "userid long, movieid long, rating double, timestamp long"), scratch, 0, PAIR, LATEST)
    want = {10: (2, 3.0, 3, 10 / 3), 20: (1, 3.0, 1, 3.0), 40: (0, None, 1, 2.5)}
    assert _merge(spark, scratch, LINES, 1) == want
    after = _current(spark, scratch)
    assert after == [(1, 10, 5.0, 200), (1, 20, 3.0, 100), (2, 10, 2.0, 100), (2, 30, 1.0, 100), (3, 10, 3.0, 50), (3, 40, 2.5, 7)]
    # the same batch once more, its lines in another order
    assert _merge(spark, scratch, LINES[::-1], 1) == want and _current(spark, scratch) == after
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert sorted(r.reason for r in rejected.collect()) == sorted(
        ["unknown_user", "unknown_movie", "out_of_range", "field_count", "bad_number", "empty", "empty"])
    # as a new batch the feed finds its own ratings and changes nothing
    assert _merge(spark, scratch, LINES, 2) == {m: (n, mean, n, mean) for m, (_, _, n, mean) in want.items()}
    assert _current(spark, scratch) == after


def test_a_feed_without_ratings_changes_nothing(spark, scratch):
    append_changes(spark.createDataFrame(STORED, "userid long, movieid long, rating double, timestamp long"), scratch, 0, PAIR, LATEST)
    assert _merge(spark, scratch, ["nothing"], 1) == {} and len(_current(spark, scratch)) == 4


def test_merged_tables_equal_the_statement(spark, data_root):
    base = f"{data_root}/sf0.001"
    ok, message = compare(movie_db_feed_merge(spark, base), MOVIE_DB_FEED_MERGE_SQL, base)
    assert ok, message
