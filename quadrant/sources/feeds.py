"""The raw ratings feed: 'user::movie::rating::epochseconds' lines.

``parse_feed`` classifies every line once; loading, quarantine, fragmentation
and the streaming jobs all build on that single classification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.functions.parsing import finite_or_null, number_or_null, strip_space, whole_number

REASONS = ("empty", "field_count", "bad_number", "out_of_range", "resent")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add typed fields and a ``reason`` (null when the line is a valid rating).

    Reasons, first that applies: 'empty', 'field_count', 'bad_number',
    'out_of_range'.  Re-sends are found by :func:`mark_resent`, which needs to
    compare lines with each other.
    """
    staged = feed.select("line_id", "line", "received_at", strip_space("line").alias("_text"))
    staged = staged.withColumn("_fields", F.split(F.col("_text"), "::", -1))
    fields = F.col("_fields")
    staged = staged.select(
        "*",
        whole_number(F.get(fields, 0)).alias("userid"),
        whole_number(F.get(fields, 1)).alias("movieid"),
        number_or_null(F.get(fields, 2)).alias("_rating"),
        whole_number(F.get(fields, 3)).alias("timestamp"))
    staged = staged.withColumn("rating", finite_or_null("_rating"))
    rating = F.col("rating")
    reason = (
        F.when(F.col("line").isNull() | (F.col("_text") == ""), F.lit("empty"))
        .when(F.size(fields) != 4, F.lit("field_count"))
        .when(F.col("userid").isNull() | F.col("movieid").isNull() | rating.isNull()
              | F.col("timestamp").isNull(), F.lit("bad_number"))
        .when((rating < 0) | (rating > 5), F.lit("out_of_range"))
    )
    return staged.select("line_id", "line", "received_at", "userid", "movieid", "rating", "timestamp",
                         reason.alias("reason"))


def mark_resent(parsed: DataFrame) -> DataFrame:
    """Set reason 'resent' on valid lines whose text already came under a smaller line_id.

    The first line_id per text comes from a partial aggregation, so a text sent
    very many times stays one row per task before the shuffle.
    """
    first = (parsed.where(F.col("line").isNotNull())
             .groupBy("line").agg(F.min("line_id").alias("_first_id")))
    joined = parsed.join(first, "line", "left")
    reason = F.when(F.col("reason").isNull() & (F.col("line_id") > F.col("_first_id")),
                    F.lit("resent")).otherwise(F.col("reason"))
    return joined.withColumn("reason", reason).drop("_first_id")


def load_ratings(feed: DataFrame) -> DataFrame:
    """Typed rating rows for every line that parses; out-of-range ratings and re-sends kept."""
    parsed = parse_feed(feed)
    return (parsed.where(F.col("reason").isNull() | (F.col("reason") == "out_of_range"))
            .select("line_id", "userid", "movieid", "rating", "timestamp", "received_at"))


def accepted_ratings(feed: DataFrame) -> DataFrame:
    """Lines that become valid ratings: parse, rating in [0, 5], and not a re-send."""
    marked = mark_resent(parse_feed(feed))
    return (marked.where(F.col("reason").isNull())
            .select("line_id", "userid", "movieid", "rating", "timestamp", "received_at"))


def rating_feed_quarantine(feed: DataFrame) -> DataFrame:
    """Every line that cannot become a valid rating, with the first reason it fails."""
    marked = mark_resent(parse_feed(feed))
    return marked.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
