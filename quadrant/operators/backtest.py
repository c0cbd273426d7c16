"""Predictions of the item-similarity recommender at given (user, movie) points.

The similarity of two movies falls linearly with the distance of their average ratings,
so the weighted sums of a prediction follow from four running sums over the user's rated
movies in order of their average: those below the movie at hand, and the rest.  The sums
are built per bucket of averages first.  A user has few buckets, and no task needs all
ratings of a busy one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.operators.ratings import movie_averages

PER_STAR = 100  # buckets
SPAN = 5.0  # of ratings: movies that far apart have no similarity
SUMS = ("c", "a", "r", "ar")


def _weighted(v: Column, all_: str, weight: str, low: dict[str, Column], total: dict[str, Column]) -> Column:
    """Sum of similarity times ``all_``; ``weight`` is the sum of average times the same."""
    high = {k: total[k] - low[k] for k in SUMS}
    return total[all_] - (v * low[all_] - low[weight] + high[weight] - v * high[all_]) / SPAN


def predict_points(known: DataFrame, points: DataFrame) -> DataFrame:
    """``points`` (userid, movieid, rating) with ``prediction`` from the ``known`` ratings.

    The prediction is null when the user or the movie has no known rating, or when no
    rated movie is similar at all.  ``known`` holds no rating of a point itself.
    """
    averages = movie_averages(known).withColumnRenamed("avg", "v")
    rated = known.join(averages, "movieid").select(
        "userid", "v", F.lit(1.0).alias("c"), F.col("v").alias("a"), F.col("rating").alias("r"), (F.col("v") * F.col("rating")).alias("ar"),
        F.lit(None).cast("struct<movieid:bigint,rating:double>").alias("point"))
    asked = points.join(averages, "movieid", "left").select(
        "userid", "v", *[F.lit(0.0).alias(k) for k in SUMS], F.struct("movieid", "rating").alias("point"))
    rows = rated.unionByName(asked.where("v IS NOT NULL")).withColumn("bucket", F.floor(F.col("v") * PER_STAR))
    buckets = rows.groupBy("userid", "bucket").agg(*[F.sum(k).alias(k) for k in SUMS])
    user = Window.partitionBy("userid")
    earlier = user.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("userid", "bucket", *[F.coalesce(F.sum(k).over(earlier), F.lit(0.0)).alias(f"{k}_before") for k in SUMS],
                             *[F.sum(k).over(user).alias(f"{k}_all") for k in SUMS])
    inside = Window.partitionBy("userid", "bucket").orderBy("v").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (rows.select("userid", "bucket", "v", "point", *[F.sum(k).over(inside).alias(k) for k in SUMS])
              .where("point IS NOT NULL").join(buckets, ["userid", "bucket"]))
    low, total = {k: F.col(f"{k}_before") + F.col(k) for k in SUMS}, {k: F.col(f"{k}_all") for k in SUMS}
    divisor, value = (_weighted(F.col("v"), k, w, low, total) for k, w in (("c", "a"), ("r", "ar")))
    found = placed.select("userid", "point.*", F.when((F.col("c_all") > 0) & (divisor != 0), value / divisor).alias("prediction"))
    unknown = asked.where("v IS NULL").select("userid", "point.*", F.lit(None).cast("double").alias("prediction"))
    return found.unionByName(unknown)


def errors(predicted: DataFrame) -> DataFrame:
    """One row: test_ratings, predicted, mae and rmse (null without predictions)."""
    off = F.col("prediction") - F.col("rating")
    return predicted.agg(F.count(F.lit(1)).alias("test_ratings"), F.count("prediction").alias("predicted"),
                         F.avg(F.abs(off)).alias("mae"), F.sqrt(F.avg(off * off)).alias("rmse"))
