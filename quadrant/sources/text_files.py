"""Headerless text files of the four feeds, written and read line by line.

Fields are split at the layout's separator only; quotes are ordinary characters.  Every
line is a row, empty ones included, which Spark's CSV reader would skip.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.functions.parsing import strip_space
from quadrant.sources import feeds, geometry, trips


@dataclass(frozen=True)
class Layout:
    columns: tuple[str, ...]
    separator: str | None = None  # None: the line is one field


RATINGS = Layout(("line",))
POINTS = Layout(("point", "category", "name"), "\t")
RECTANGLES = Layout(("rectangle", "name"), "\t")
TRIPS = Layout(("vendor", "pickup_time", "dropoff_time", "passenger_count", "trip_distance", "pickup_point", "fare_amount"), ";")


def write_lines(rows: DataFrame, layout: Layout, path: str) -> None:
    """One line for each row; nulls become empty, line breaks and separators inside a field spaces."""
    breaks = "\r\n" + (layout.separator or "")
    fields = [F.translate(F.coalesce(F.col(c).cast("string"), F.lit("")), breaks, " " * len(breaks)) for c in layout.columns]
    rows.select(F.concat_ws(layout.separator or "", *fields).alias("value")).write.option("lineSep", "\n").text(path)


def read_fields(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """The text fields of every line under the layout's names; fields that a line lacks are null."""
    lines = spark.read.schema("value string").option("lineSep", "\n").text(path)
    if layout.separator is None:
        return lines.select(F.col("value").alias(layout.columns[0]))
    parts = lines.select(F.split("value", layout.separator, -1).alias("parts"))
    return parts.select(*[F.get("parts", F.lit(i)).alias(c) for i, c in enumerate(layout.columns)])


def load_ratings(spark: SparkSession, path: str) -> DataFrame:
    """userid, movieid, rating, timestamp of every line that parses."""
    lines = read_fields(spark, path, RATINGS).select(F.lit(None).cast("long").alias("line_id"), "line",
                                                     F.lit(None).cast("timestamp").alias("received_at"))
    return feeds.load_ratings(lines).drop("line_id", "received_at")


def load_points(spark: SparkSession, path: str) -> DataFrame:
    """name, category, x, y of every line with a usable point."""
    return geometry.load_points(read_fields(spark, path, POINTS), "name", keep=("category",))


def load_rectangles(spark: SparkSession, path: str) -> DataFrame:
    """name, rectangle text and bounds of every line with a usable rectangle."""
    return geometry.load_rectangles(read_fields(spark, path, RECTANGLES), "name")


def load_trips(spark: SparkSession, path: str) -> DataFrame:
    """Typed trips, one for each line with a usable pickup; repeated trips stay."""
    lines = read_fields(spark, path, TRIPS).select("*", F.lit(None).cast("long").alias("trip_id"),
                                                   F.lit(None).cast("timestamp").alias("received_at"))
    kept = ("vendor", "dropoff_time", "passenger_count", "trip_distance", "fare_amount")
    parsed = trips.parse_pickups(lines, *kept).where(F.col("status") == trips.OK)
    numbers = {c: strip_space(c).try_cast("int" if c == "passenger_count" else "double") for c in kept[2:]}
    return parsed.withColumns(numbers).drop("trip_id", "received_at", "status")


def wall_seconds(time: Column) -> Column:
    """Seconds since 1970 of a wall-clock time read as UTC, whatever the session's time zone."""
    return F.unix_date(time.cast("date")).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
