"""Loading the feeds from headerless text files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.session import shared_dir
from quadrant.sources import text_files as T
from quadrant.sources.tables import read_table

# file: (table it is written from, layout, loader, typed columns to describe)
FILES = {
    "ratings": ("rating_feed", T.RATINGS, T.load_ratings, ("userid", "movieid", "rating", "timestamp")),
    "points": ("places", T.POINTS, T.load_points, ("x", "y")),
    "rectangles": ("zones", T.RECTANGLES, T.load_rectangles, ("xmin", "ymin", "xmax", "ymax")),
    "trips": ("trips", T.TRIPS, T.load_trips, ("pickup_ts", "x", "y")),
}


def load_text_file(spark: SparkSession, file: str, text_path: str, table_path: str) -> DataFrame:
    """Load one text file into a typed table; lines, loaded lines and range of each typed column."""
    _, layout, load, columns = FILES[file]
    load(spark, text_path).write.parquet(table_path)
    typed = spark.read.parquet(table_path)
    lines = T.read_fields(spark, text_path, layout).agg(F.count(F.lit(1)).alias("lines"))
    values = {c: T.wall_seconds(F.col(c)) if c == "pickup_ts" else F.col(c) for c in columns}
    found = typed.agg(F.count(F.lit(1)).alias("loaded"), *[F.struct(
        F.lit(c).alias("column_name"), F.min(v).cast("double").alias("min_value"), F.max(v).cast("double").alias("max_value")).alias(f"_{c}")
        for c, v in values.items()])
    # both sides are one row
    return (lines.join(found, F.lit(True)).select("lines", "loaded", F.inline(F.array(*[f"_{c}" for c in columns])))
            .select(F.lit(file).alias("file"), "column_name", "lines", "loaded", "min_value", "max_value"))


def text_file_load(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the four feeds as text below ``output``/text, load them into ``output``/tables and describe the columns."""
    output = output or shared_dir(spark, "text_file_load")
    reports = []
    for file, (table, layout, _, _) in FILES.items():
        T.write_lines(read_table(spark, base_dir, table), layout, f"{output}/text/{file}")
        reports.append(load_text_file(spark, file, f"{output}/text/{file}", f"{output}/tables/{file}"))
    every = reports[0]
    for report in reports[1:]:
        every = every.unionByName(report)
    return every
