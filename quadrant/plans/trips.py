"""Trip feed jobs: parsing, quality report and current versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.operators.upsert import merge_latest
from quadrant.session import shared_dir
from quadrant.sources import trips as T
from quadrant.sources.tables import read_table


def load_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """trip_id, pickup_ts, x, y for each trip's latest version with a usable pickup."""
    return T.load_trips(read_table(spark, base_dir, "trips"))


def trip_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current trip versions per quality reason."""
    return T.trip_quarantine(read_table(spark, base_dir, "trips"))


def trip_latest_versions(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the feed into the current-trips table and return one row per trip.

    ``versions`` counts the distinct arrival times over all feeds merged so far.
    """
    path = table_path or shared_dir(spark, "current_trips")
    # versions are counted again after the merge, over old and new arrival times
    latest = T.trip_latest_versions(read_table(spark, base_dir, "trips")).drop("versions")
    merged = merge_latest(spark, path, latest, ["trip_id"], ["received_at"], unique=True,
                          gathered={"received_times": F.array_distinct})
    return merged.select(*T.TRIP_COLUMNS, F.size("received_times").alias("versions"))
