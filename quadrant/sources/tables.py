"""Explicit schemas for the stored tables and a reader that never infers types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, D, I, TS = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("userid", L), ("name", S)),
    "movies": _schema(("movieid", L), ("title", S)),
    "genres": _schema(("genreid", L), ("name", S)),
    "hasagenre": _schema(("movieid", L), ("genreid", L)),
    "taginfo": _schema(("tagid", L), ("content", S)),
    "tags": _schema(("userid", L), ("movieid", L), ("tagid", L), ("timestamp", L)),
    "ratings": _schema(("userid", L), ("movieid", L), ("rating", D), ("timestamp", L)),
    "rating_feed": _schema(("line_id", L), ("line", S), ("received_at", TS)),
    "trips": _schema(
        ("trip_id", L), ("vendor", S), ("medallion", S), ("pickup_time", S),
        ("dropoff_time", S), ("passenger_count", I), ("trip_distance", D),
        ("pickup_point", S), ("dropoff_point", S), ("fare_amount", D),
        ("payment_type", S), ("received_at", TS)),
    "places": _schema(("place_id", L), ("point", S), ("category", S), ("name", S)),
    "zones": _schema(("zone_id", L), ("rectangle", S), ("name", S)),
}

MOVIE_TABLES = ("users", "movies", "genres", "taginfo", "ratings", "tags", "hasagenre")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching the table's file, usable as a file stream source path.

    The stream source watches the folder of a glob, so new files named like the
    table are picked up as they arrive.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"
