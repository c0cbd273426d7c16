"""The streaming jobs run over a stored table, read as a stream of arriving files.

Each function watches the table's file under ``base_dir`` with a file stream
source, processes everything available, stops, and returns the final table.
State and outputs live under a fresh folder in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrant.session import shared_dir
from quadrant.sources.tables import read_table, table_glob
from quadrant.streaming import ratings as RS
from quadrant.streaming import trips as TS
from quadrant.streaming.common import run


def trip_stream_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Current-trips table built by the streaming upsert."""
    root = root or shared_dir(spark, "trip_stream_ingest")
    run(TS.start_trip_ingest(spark, table_glob(base_dir, "trips"), root))
    return TS.current_trips(spark, root)


def hot_cells_stream_daily(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per-day trip counts per 0.01-degree cell from the trip stream."""
    root = root or shared_dir(spark, "hot_cells_stream_daily")
    run(TS.start_daily_cell_counts(spark, table_glob(base_dir, "trips"), root))
    return TS.daily_cell_counts(spark, root)


def hot_zones_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Running pickup counts per zone rectangle from the trip stream."""
    root = root or shared_dir(spark, "hot_zones_stream")
    zones = read_table(spark, base_dir, "zones")
    run(TS.start_zone_counts(spark, table_glob(base_dir, "trips"), zones, root))
    return TS.zone_counts(spark, root)


def rating_feed_stream_routing(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Accepted feed lines with their range bucket and round-robin fragment."""
    root = root or shared_dir(spark, "rating_feed_stream_routing")
    run(RS.start_feed_routing(spark, table_glob(base_dir, "rating_feed"), root))
    return RS.routed_lines(spark, root)


def rating_stream_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Current rating per (user, movie) maintained from the feed stream."""
    root = root or shared_dir(spark, "rating_stream_upsert")
    run(RS.start_rating_upsert(spark, table_glob(base_dir, "rating_feed"), root))
    return RS.current_ratings(spark, root)
