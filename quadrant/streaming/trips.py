"""Streaming trip ingest, daily cell counts and running hot-zone counts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.functions.parsing import all_present, with_number_fields, with_wall_clock_time
from quadrant.operators.hotspots import cell_index
from quadrant.operators.spatial import hot_zones
from quadrant.operators.upsert import append_changes, read_current, read_table_if_exists
from quadrant.sources.geometry import load_rectangles
from quadrant.sources.tables import SCHEMAS
from quadrant.sources.trips import OK, parse_pickups
from quadrant.streaming.common import read_stream, run, write_batch_partition

TRIPS = SCHEMAS["trips"]


def start_trip_ingest(spark: SparkSession, source: str, root: str, available_now: bool = True):
    """Upsert arriving trip rows into the current-trips table at ``<root>/current``
    keyed by trip_id (latest received wins).

    The table is merged on read: each micro-batch appends its latest row per
    trip to the change log (its own batch folder, replaced on replay), and
    :func:`current_trips` keeps the latest row per trip over base and log;
    ``quadrant.operators.upsert.compact`` folds the log into the base.
    Unusable rows (bad pickup time or point) also go to ``<root>/quarantine``;
    in the current table such a trip has null pickup_ts, x and y.
    """
    table, quarantine = os.path.join(root, "current"), os.path.join(root, "quarantine")

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_pickups(batch, "fare_amount").persist()
        bad = parsed.where(F.col("status") != OK).select("trip_id", "received_at", "status")
        write_batch_partition(bad, quarantine, batch_id)
        usable = F.col("status") == OK
        rows = parsed.select(
            "trip_id",
            F.when(usable, F.col("pickup_ts")).alias("pickup_ts"),
            F.when(usable, F.col("x")).alias("x"),
            F.when(usable, F.col("y")).alias("y"),
            "fare_amount", "received_at")
        append_changes(rows, table, batch_id, ["trip_id"], ["received_at"])
        parsed.unpersist()

    writer = (read_stream(spark, source, TRIPS).writeStream.foreachBatch(apply)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_trips(spark: SparkSession, root: str) -> DataFrame:
    current = read_current(spark, os.path.join(root, "current"), ["trip_id"], ["received_at"])
    if current is None:
        return spark.createDataFrame([], "trip_id long, pickup_ts timestamp_ntz, x double, y double, "
                                         "fare_amount double, received_at timestamp")
    return current.select("trip_id", "pickup_ts", "x", "y", "fare_amount", "received_at")


def first_arrivals(stream: DataFrame, values: list[str]) -> DataFrame:
    """Per trip_id: the values of its first-received row and when that row arrived.

    A streaming aggregation keyed by trip_id keeps, in Spark's state store,
    ``min_by(value, received_at)`` for each value column.  ``current_timestamp``
    is fixed per micro-batch (and reused when a batch is replayed), so
    ``first_batch`` is the time of the first batch that held the trip and
    ``batch_time`` the time of the latest batch touching the trip.  A trip is
    new in a batch exactly when the two are equal.
    """
    tagged = stream.withColumn("_at", F.current_timestamp())
    return tagged.groupBy("trip_id").agg(
        F.min("received_at").alias("received_at"),
        F.max("received_at").alias("last_received"),
        *[F.min_by(c, "received_at").alias(c) for c in values],
        F.min("_at").alias("first_batch"),
        F.max("_at").alias("batch_time"))


def new_in_batch(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("first_batch") == F.col("batch_time"))


def utc_day(time: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def start_daily_cell_counts(spark: SparkSession, source: str, root: str,
                            allowance_hours: int = 48, step: float = 0.01,
                            available_now: bool = True):
    """Per-day pickup counts per cell, each trip once, from its first-received row.

    That row counts when its pickup (wall time read as UTC) and point parse
    and it arrived at most ``allowance_hours`` after the pickup.  Each batch
    writes its partial counts under ``<root>/partials/batch_id=<id>``; a day
    whose lateness allowance has passed (by the latest arrival seen) gets its
    final counts written to ``<root>/closed/day=<date>``.
    """
    partials, closed = os.path.join(root, "partials"), os.path.join(root, "closed")
    raw = read_stream(spark, source, TRIPS).select("trip_id", "received_at", "pickup_time", "pickup_point")
    stream = with_number_fields(with_wall_clock_time(raw, "pickup_time", "pickup", utc=True),
                                "pickup_point", ["lon", "lat"], drop_parens=True).drop("pickup_time", "pickup_point")
    firsts = first_arrivals(stream, ["pickup", "lon", "lat"])
    allowance = F.expr(f"INTERVAL {int(allowance_hours)} HOURS")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch = batch.persist()
        on_time = (all_present(F.col("pickup"), F.col("lon"), F.col("lat"))
                   & (F.col("received_at") <= F.col("pickup") + allowance))
        counted = new_in_batch(batch).where(on_time).select(
            cell_index("lon", step).alias("x"), cell_index("lat", step).alias("y"),
            utc_day(F.col("pickup")).alias("day")).where("x IS NOT NULL AND y IS NOT NULL")
        part = counted.groupBy("x", "y", "day").agg(F.count(F.lit(1)).alias("n"))
        write_batch_partition(part, partials, batch_id)
        horizon = batch.agg(F.max("last_received")).first()[0]
        batch.unpersist()
        if horizon is None:
            return
        totals = spark_.read.parquet(partials).groupBy("day", "x", "y").agg(F.sum("n").alias("n"))
        done = totals.where(F.col("day") <= utc_day(F.lit(horizon) - allowance - F.expr("INTERVAL 1 DAY")))
        (done.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(closed))

    writer = (firsts.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """x, y, day, n over closed and still open days."""
    parts = read_table_if_exists(spark, os.path.join(root, "partials"))
    if parts is None:
        return spark.createDataFrame([], "x int, y int, day date, n long")
    return parts.groupBy("x", "y", "day").agg(F.sum("n").cast("long").alias("n"))


def start_zone_counts(spark: SparkSession, source: str, zones: DataFrame, root: str,
                      available_now: bool = True):
    """Running pickups per zone rectangle, each trip counted once from its first row.

    New trips of each batch go through the grid range join against the static
    zones; per-batch counts land under ``<root>/partials/batch_id=<id>``.
    """
    partials = os.path.join(root, "partials")
    raw = read_stream(spark, source, TRIPS).select("trip_id", "received_at", "pickup_point")
    stream = with_number_fields(raw, "pickup_point", ["x", "y"], drop_parens=True).drop("pickup_point")
    firsts = first_arrivals(stream, ["x", "y"])
    rects = load_rectangles(zones).select("zone_id", "rectangle", "xmin", "ymin", "xmax", "ymax")

    def apply(batch: DataFrame, batch_id: int) -> None:
        points = new_in_batch(batch).where(all_present(F.col("x"), F.col("y"))).select("x", "y")
        write_batch_partition(hot_zones(points, rects), partials, batch_id)

    writer = (firsts.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def zone_counts(spark: SparkSession, root: str) -> DataFrame:
    parts = read_table_if_exists(spark, os.path.join(root, "partials"))
    if parts is None:
        return spark.createDataFrame([], "rectangle string, noOfPoints long")
    return parts.groupBy("rectangle").agg(F.sum("noOfPoints").cast("long").alias("noOfPoints"))


__all__ = ["start_trip_ingest", "current_trips", "start_daily_cell_counts", "daily_cell_counts",
           "start_zone_counts", "zone_counts", "run"]
