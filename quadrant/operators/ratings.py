"""Genre and rating analytics over the movie database.

"Counted" ratings are the ones the schema would accept: a non-null rating in
[0, 5], an existing user and movie, and per (user, movie) only the latest
timestamp (ties: the higher rating).  Averages over genres are computed from
per-movie sums, so the ratings table is aggregated once (with map-side
combining, which absorbs very popular movies) before any genre join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull() & F.col("rating").between(0, 5))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (userid, movieid): greatest timestamp, then highest rating.

    Two aggregations over plain numbers, which Spark hashes, on one shuffle; the
    maximum of a struct would sort all ratings.  A missing timestamp counts as the earliest.
    """
    key = ["userid", "movieid"]
    by_time = ratings.repartition(*key).groupBy(*key, "timestamp").agg(F.max("rating").alias("rating"))
    order = F.coalesce(F.col("timestamp"), F.lit(-(1 << 63)))
    return by_time.groupBy(*key).agg(F.max_by("rating", order).alias("rating"),
                                     F.max("timestamp").alias("timestamp"))


def counted_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """userid, movieid, rating, timestamp of the ratings the schema accepts.

    The existence checks are semi-joins; AQE turns them into broadcast joins
    when the measured key side is small and splits skewed partitions otherwise.
    """
    # movies first: a later aggregation per movie then combines before its shuffle
    known = valid_ratings(ratings).join(movies.select("movieid"), "movieid", "left_semi")
    return (latest_ratings(known).join(users.select("userid"), "userid", "left_semi")
            .select("userid", "movieid", "rating", "timestamp"))


def genre_links(hasagenre: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct (movieid, genreid) links whose movie and genre both exist."""
    return (hasagenre.select("movieid", "genreid").distinct()
            .join(movies.select("movieid"), "movieid", "left_semi")
            .join(genres.select("genreid"), "genreid", "left_semi"))


def movie_sums(counted: DataFrame) -> DataFrame:
    """movieid, n (counted ratings) and total (their sum)."""
    return counted.groupBy("movieid").agg(F.count(F.lit(1)).alias("n"),
                                          F.sum("rating").alias("total"))


def movie_averages(counted: DataFrame) -> DataFrame:
    """movieid, avg over all counted ratings of the movie."""
    return counted.groupBy("movieid").agg(F.avg("rating").alias("avg"))


def movies_per_genre(links: DataFrame, genres: DataFrame) -> DataFrame:
    per_genre = links.groupBy("genreid").agg(F.count(F.lit(1)).alias("moviecount"))
    return per_genre.join(genres.select("genreid", "name"), "genreid").select(
        "genreid", "name", "moviecount")


def avg_rating_per_genre(counted: DataFrame, links: DataFrame, genres: DataFrame) -> DataFrame:
    sums = movie_sums(counted)
    per_genre = (sums.join(links, "movieid").groupBy("genreid")
                 .agg((F.sum("total") / F.sum("n")).alias("rating")))
    return per_genre.join(genres.select("genreid", "name"), "genreid").select("name", "rating")


def frequently_rated_movies(counted: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    counts = counted.groupBy("movieid").agg(F.count(F.lit(1)).alias("countofratings"))
    return (counts.where(F.col("countofratings") >= k)
            .join(movies.select("movieid", "title"), "movieid")
            .select("movieid", "title", "countofratings"))


def genre_movies(links: DataFrame, genres: DataFrame, name: str) -> DataFrame:
    """movieid of the movies linked to the genre called ``name`` (exact match)."""
    ids = genres.where(F.col("name") == F.lit(name)).select("genreid")
    return links.join(ids, "genreid", "left_semi").select("movieid").distinct()


def movies_in_genre(links: DataFrame, genres: DataFrame, movies: DataFrame, name: str = "Comedy") -> DataFrame:
    return (movies.select("movieid", "title")
            .join(genre_movies(links, genres, name), "movieid", "left_semi"))


def avg_rating_per_movie(counted: DataFrame, movies: DataFrame) -> DataFrame:
    return (movie_averages(counted).join(movies.select("movieid", "title"), "movieid")
            .select("movieid", "title", F.col("avg").alias("average")))


def _mean_over(counted: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """One row: the mean of counted ratings on ``movie_ids`` (null when there are none)."""
    sums = movie_sums(counted).join(movie_ids, "movieid", "left_semi")
    return sums.agg((F.sum("total") / F.sum("n")).alias("average"))


def avg_rating_in_genre(counted, links, genres, name: str = "Comedy") -> DataFrame:
    return _mean_over(counted, genre_movies(links, genres, name))


def avg_rating_in_both_genres(counted, links, genres, a: str = "Comedy", b: str = "Romance") -> DataFrame:
    both = genre_movies(links, genres, a).join(genre_movies(links, genres, b), "movieid", "left_semi")
    return _mean_over(counted, both)


def avg_rating_in_genre_except(counted, links, genres, a: str = "Romance", b: str = "Comedy") -> DataFrame:
    only = genre_movies(links, genres, a).join(genre_movies(links, genres, b), "movieid", "left_anti")
    return _mean_over(counted, only)


def user_ratings(counted: DataFrame, user: int = 1) -> DataFrame:
    return counted.where(F.col("userid") == F.lit(user)).select("movieid", "rating")


def unseen_movies(counted: DataFrame, movies: DataFrame, user: int = 1) -> DataFrame:
    seen = counted.where(F.col("userid") == F.lit(user)).select("movieid")
    return movies.select("movieid", "title").join(seen, "movieid", "left_anti")


def seen_unseen_averages(counted: DataFrame, user: int = 1) -> DataFrame:
    seen = counted.where(F.col("userid") == F.lit(user)).select("movieid", F.lit(True).alias("seen"))
    return (movie_averages(counted).join(seen, "movieid", "left")
            .select("movieid", "avg", F.coalesce(F.col("seen"), F.lit(False)).alias("seen")))
