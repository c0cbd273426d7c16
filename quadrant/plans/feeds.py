"""Ratings feed jobs: typed loading and the quarantine of unusable lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.sources import feeds
from quadrant.sources.tables import read_table


def load_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rating rows for every parsable feed line."""
    return feeds.load_ratings(read_table(spark, base_dir, "rating_feed"))


def rating_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines that cannot become valid ratings, with the first failing reason."""
    return feeds.rating_feed_quarantine(read_table(spark, base_dir, "rating_feed"))


def rating_feed_lateness(spark: SparkSession, base_dir: str, late_after_hours: int = 24) -> DataFrame:
    """arrival_day, lines, late_lines, max_delay_hours for the feed's valid ratings.

    A valid line (parses, rating in [0, 5], not a re-send) is late when it
    arrives more than ``late_after_hours`` after the time written in it.  The
    arrival day is the UTC date of received_at.
    """
    accepted = feeds.accepted_ratings(read_table(spark, base_dir, "rating_feed"))
    delay = (F.unix_timestamp("received_at") - F.col("timestamp")) / 3600.0
    # days since the epoch of the arrival instant: the UTC date whatever the session time zone
    day = F.date_from_unix_date(F.floor(F.unix_timestamp("received_at") / 86400).cast("int"))
    return (accepted.select(day.alias("arrival_day"), delay.alias("delay"))
            .groupBy("arrival_day")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("delay") > late_after_hours).alias("late_lines"),
                 F.max("delay").alias("max_delay_hours")))
