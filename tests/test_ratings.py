"""Movie analytics and the bucketed recommender against direct computation (made-up ratings)."""

import math
import random

from quadrant.operators import ratings as R

SCHEMA = "userid long, movieid long, rating double, timestamp long"


def _brute(rows, threshold=None, only_user=None):
    by_movie, by_user = {}, {}
    for u, m, r in rows:
        by_movie.setdefault(m, []).append(r)
        by_user.setdefault(u, {})[m] = r
    avg = {m: sum(v) / len(v) for m, v in by_movie.items()}
    out = {}
    for u, seen in by_user.items():
        if only_user is not None and u != only_user:
            continue
        for m in avg:
            if m in seen:
                continue
            sims = [(1 - abs(avg[s] - avg[m]) / 5, r) for s, r in seen.items()]
            den = sum(w for w, _ in sims)
            pred = sum(w * r for w, r in sims) / den if den != 0 else None
            if threshold is None or (pred is not None and pred > threshold):
                out[(u, m)] = pred
    return out


def _counted(spark, rows):
    return spark.createDataFrame([(u, m, r, 0) for u, m, r in rows], SCHEMA)


def test_counted_ratings_rules(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 2.0, 20), (1, 2, None, 30), (1, 3, 5.5, 1), (9, 1, 3.0, 1),
         (1, 8, 1.0, 1), (1, 4, 0.0, 5), (1, 4, 0.0, 5)], SCHEMA)
    users = spark.createDataFrame([(1, "a")], "userid long, name string")
    movies = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "movieid long, title string")
    got = {(r.userid, r.movieid): (r.rating, r.timestamp) for r in R.counted_ratings(ratings, users, movies).collect()}
    assert got == {(1, 1): (4.0, 20), (1, 4): (0.0, 5)}


def test_genre_averages(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 1), (2, 1, 2.0, 1), (1, 2, 5.0, 1), (1, 3, 1.0, 1)], SCHEMA)
    users = spark.createDataFrame([(1, "a"), (2, "b")], "userid long, name string")
    movies = spark.createDataFrame([(1, "A"), (2, "A"), (3, "C")], "movieid long, title string")
    genres = spark.createDataFrame([(5, "Comedy"), (14, "Romance"), (20, "Empty")], "genreid long, name string")
    links = R.genre_links(spark.createDataFrame([(1, 5), (1, 5), (1, 14), (2, 14), (3, 5), (4, 5), (2, 99)],
                                                "movieid long, genreid long"), movies, genres)
    counted = R.counted_ratings(ratings, users, movies)
    per_genre = {r.name: r.rating for r in R.avg_rating_per_genre(counted, links, genres).collect()}
    assert per_genre == {"Comedy": (4 + 2 + 1) / 3, "Romance": (4 + 2 + 5) / 3}
    assert {r.name: r.moviecount for r in R.movies_per_genre(links, genres).collect()} == {"Comedy": 2, "Romance": 2}
    assert R.avg_rating_in_both_genres(counted, links, genres).first().average == 3.0
    assert R.avg_rating_in_genre_except(counted, links, genres).first().average == 5.0
    assert R.avg_rating_in_genre(counted, links, genres, "Nothing").first().average is None
    assert {r.movieid for r in R.frequently_rated_movies(counted, movies, 2).collect()} == {1}


def test_latest_rating_hashes_on_one_shuffle(spark):
    ratings = spark.createDataFrame([(1, 1, 3.0, 10), (1, 1, 2.0, 20), (1, 1, 4.0, 20), (1, 2, 1.0, None), (1, 2, 5.0, None),
                                     (1, 3, 5.0, None), (1, 3, 1.0, -5), (1, 4, None, 9), (1, 4, 2.0, 8), (None, 1, 1.0, 1)], SCHEMA)
    latest = R.latest_ratings(ratings)
    assert {(r.userid, r.movieid): (r.rating, r.timestamp) for r in latest.collect()} == {
        (1, 1): (4.0, 20), (1, 2): (5.0, None), (1, 3): (1.0, -5), (1, 4): (None, 9), (None, 1): (1.0, 1)}
    plan = R.latest_ratings(ratings)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and plan.count("Exchange hashpartitioning") == 1
