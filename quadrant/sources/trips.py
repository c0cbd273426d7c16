"""Raw taxi trip records: versions, parsing and feed quality.

A trip can arrive several times (exact re-sends and fare corrections); the row
with the latest ``received_at`` is its current version.  Parsing happens before
the shuffle that picks that version, so only narrow typed rows cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.functions.parsing import all_present, with_number_fields, with_wall_clock_time

TRIP_COLUMNS = ("trip_id", "vendor", "medallion", "pickup_time", "dropoff_time",
                "passenger_count", "trip_distance", "pickup_point", "dropoff_point",
                "fare_amount", "payment_type", "received_at")

# Service area used by the feed-quality report: lon [-74.50, -73.70], lat [40.50, 40.90].
SERVICE_AREA = (-74.50, -73.70, 40.50, 40.90)


# Pickup status codes; integers keep the per-trip aggregation buffers fixed-width.
OK, BAD_TIME, BAD_POINT, OUTSIDE = 0, 1, 2, 3
STATUS_NAMES = {OK: "ok", BAD_TIME: "bad_time", BAD_POINT: "bad_point", OUTSIDE: "outside_area"}


def status_name(code):
    """Reason text of a status code column."""
    pairs = [item for k, v in STATUS_NAMES.items() for item in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), code)


def parse_pickups(trips: DataFrame, *keep: str) -> DataFrame:
    """trip_id, received_at, pickup_ts (wall clock), x, y and a ``status`` code.

    status is BAD_TIME, BAD_POINT (first that applies) or OK.
    """
    base = trips.select("trip_id", "received_at", *keep, "pickup_time", "pickup_point")
    parsed = with_number_fields(with_wall_clock_time(base, "pickup_time", "pickup_ts"),
                                "pickup_point", ["x", "y"], drop_parens=True)
    status = (F.when(F.col("pickup_ts").isNull(), F.lit(BAD_TIME))
              .when(~all_present(F.col("x"), F.col("y")), F.lit(BAD_POINT))
              .otherwise(F.lit(OK)))
    return parsed.select("trip_id", "received_at", *keep, "pickup_ts", "x", "y", status.alias("status"))


def latest_per_trip(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Keep, per trip_id, the values of ``cols`` from the row with the latest received_at.

    One ``max_by`` per column: with numeric columns the aggregation buffer is
    fixed-width, so Spark uses a hash aggregate with map-side combining (copies
    of one trip collapse inside each task before the shuffle on trip_id).  Rows
    equal in trip_id and received_at are copies, so every column is taken from
    the same version.
    """
    picks = [(F.max("received_at") if c == "received_at" else F.max_by(c, "received_at")).alias(c)
             for c in cols]
    return rows.groupBy("trip_id").agg(*picks)


def current_pickups(trips: DataFrame, *keep: str) -> DataFrame:
    """Parsed pickup of each trip's latest version, usable or not (see ``status``)."""
    parsed = parse_pickups(trips, *keep)
    cols = ["received_at", *keep, "pickup_ts", "x", "y", "status"]
    return latest_per_trip(parsed, cols)


def current_points(trips: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """trip_id and the coordinates of each trip's latest version, for trips on which all are usable.

    ``columns`` maps a text column such as ``pickup_point`` to the names of its coordinates.
    """
    parsed, names = trips.select("trip_id", "received_at", *columns), [n for pair in columns.values() for n in pair]
    for source, pair in columns.items():
        parsed = with_number_fields(parsed, source, list(pair), drop_parens=True)
    latest = latest_per_trip(parsed.select("trip_id", "received_at", *names), names)
    return latest.where(all_present(*[F.col(n) for n in names]))


def load_trips(trips: DataFrame) -> DataFrame:
    """One row per trip with a usable pickup: trip_id, pickup_ts, x, y."""
    return (current_pickups(trips).where(F.col("status") == OK)
            .select("trip_id", "pickup_ts", "x", "y"))


def trip_quarantine(trips: DataFrame) -> DataFrame:
    """Count of current trip versions per quality reason, plus 'ok' for the rest."""
    lon_lo, lon_hi, lat_lo, lat_hi = SERVICE_AREA
    cur = current_pickups(trips)
    outside = ~(F.col("x").between(lon_lo, lon_hi) & F.col("y").between(lat_lo, lat_hi))
    code = F.when((F.col("status") == OK) & outside, F.lit(OUTSIDE)).otherwise(F.col("status"))
    counted = cur.groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("trips"))
    return counted.select(status_name(F.col("code")).alias("reason"), "trips")


def trip_latest_versions(trips: DataFrame) -> DataFrame:
    """Every column of each trip's latest row, its ``received_times`` and their number, ``versions``.

    One shuffle: rows are hash-partitioned by trip_id once, and both the
    per-version de-duplication and the per-trip pick run on that partitioning.
    """
    cols = [c for c in TRIP_COLUMNS if c not in ("trip_id", "received_at")]
    by_trip = trips.repartition("trip_id")
    # rows equal in trip_id and received_at are copies: keep one per version
    versions = (by_trip.groupBy("trip_id", "received_at")
                .agg(F.any_value(F.struct(*[F.col(c) for c in cols])).alias("_v")))
    latest = versions.groupBy("trip_id").agg(
        F.max_by(F.struct("received_at", "_v"), F.col("received_at")).alias("_l"),
        F.collect_list("received_at").alias("received_times"))
    return latest.select("trip_id", *[F.col(f"_l._v.{c}").alias(c) for c in cols],
                         F.col("_l.received_at").alias("received_at"), "received_times").select(
        *TRIP_COLUMNS, "received_times", F.size("received_times").alias("versions"))
