"""Merging raw rating lines into a store of current ratings.

The store is a log of batches (see :mod:`quadrant.operators.upsert`): a merge writes
what the feed holds and leaves the stored ratings as they are.  Of a user's ratings of
a movie the one with the latest time in the line counts, and of equally late ones the
highest, so late, repeated and reordered lines do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.operators.upsert import append_changes, stored_changes
from quadrant.session import checkpoint_root
from quadrant.sources.feeds import parse_feed

PAIR = ["userid", "movieid"]
LATEST = ["timestamp", "rating"]


def check_lines(feed: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """The parsed lines; ``reason`` also names valid ratings of unknown users and movies."""
    lines = parse_feed(feed)
    for key, table in (("userid", users), ("movieid", movies)):
        lines = lines.join(table.select(key, F.lit(True).alias(f"known_{key}")).distinct(), key, "left")
    unknown = (F.when(F.col("known_userid").isNull(), F.lit("unknown_user"))
               .when(F.col("known_movieid").isNull(), F.lit("unknown_movie")))
    return lines.withColumn("reason", F.coalesce("reason", unknown)).drop("known_userid", "known_movieid")


def movie_changes(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Number and mean of the ratings of each movie in ``accepted``, before and after it joins ``stored``.

    Both may hold several ratings of a pair.  Ratings of other movies are left out
    before the one shuffle by pair, which serves both states.
    """
    touched = accepted.select("movieid").distinct()
    rows = (stored.join(touched, "movieid", "left_semi").select(*PAIR, "timestamp", "rating", F.col("rating").alias("old"))
            .unionByName(accepted.select(*PAIR, "timestamp", "rating", F.lit(None).cast("double").alias("old"))))
    by_time = rows.repartition(*PAIR).groupBy(*PAIR, "timestamp").agg(F.max("rating").alias("rating"), F.max("old").alias("old"))
    time = F.coalesce("timestamp", F.lit(-(1 << 63)))
    pairs = by_time.groupBy(*PAIR).agg(F.max_by("old", F.when(F.col("old").isNotNull(), time)).alias("before"),
                                       F.max_by("rating", time).alias("after"))
    return pairs.groupBy("movieid").agg(*[f(state).alias(f"{name}_{state}") for state in ("before", "after")
                                          for name, f in (("count", F.count), ("average", F.avg))])


def merge_feed(feed: DataFrame, users: DataFrame, movies: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Add the feed's ratings to the store as one batch; returns its :func:`movie_changes`.

    Lines that are no rating of a known user and movie go to ``<store>/rejected`` with
    a reason.  A batch merged again replaces itself and reports the same changes, as
    long as the log has not been compacted past it.
    """
    spark = feed.sparkSession
    checkpoint_root(spark)
    lines = check_lines(feed, users, movies).checkpoint()
    (lines.where(F.col("reason").isNotNull()).select("line_id", "line", "received_at", "reason", F.lit(batch_id).alias("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{store}/rejected"))
    append_changes(lines.where(F.col("reason").isNull()).select(*PAIR, *LATEST), store, batch_id, PAIR, LATEST)
    merged = spark.read.parquet(f"{store}/log").where(F.col("batch_id") == batch_id)
    return movie_changes(stored_changes(spark, store, before=batch_id), merged)
