"""Range and round-robin fragmentation of the ratings, routed inserts and lookups.

Layouts are written under the shared checkpoint folder unless a location is
given; each job returns the rows it stored or found.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.operators import fragment_store
from quadrant.operators import partitioning as P
from quadrant.session import shared_dir
from quadrant.sources import feeds
from quadrant.sources.sinks import write_csv
from quadrant.sources.tables import SCHEMAS, read_table

RATING_COLUMNS = ["userid", "movieid", "rating", "timestamp"]
RATINGS_SCHEMA = SCHEMAS["ratings"]


def build_layouts(spark: SparkSession, ratings: DataFrame, root: str, n: int = 5) -> tuple[str, str]:
    """Write the range and round-robin layouts of ``ratings`` under ``root``."""
    range_path, rr_path = os.path.join(root, "range"), os.path.join(root, "round_robin")
    P.write_layout(P.range_partition(ratings, n), range_path, P.RANGE, n)
    P.write_layout(P.round_robin_partition(ratings, n), rr_path, P.ROUND_ROBIN, n)
    return range_path, rr_path


def _layouts(spark: SparkSession, base_dir: str, n: int = 5, root: str | None = None) -> tuple[str, str]:
    """The layouts stored under ``root``; they are built from the ratings if there are none."""
    root = root or shared_dir(spark, "fragments")
    paths = os.path.join(root, "range"), os.path.join(root, "round_robin")
    if all(P.has_layout(spark, path) for path in paths):
        return paths
    return build_layouts(spark, read_table(spark, base_dir, "ratings"), root, n)


def range_partition(spark: SparkSession, base_dir: str, n: int = 5, root: str | None = None) -> DataFrame:
    """Write the range layout and return its rows with their bucket."""
    path = os.path.join(root or shared_dir(spark, "range_partition"), "range")
    P.write_layout(P.range_partition(read_table(spark, base_dir, "ratings"), n), path, P.RANGE, n)
    return P.read_layout(spark, path, RATINGS_SCHEMA).select(*RATING_COLUMNS, "partition_id")


def round_robin_partition(spark: SparkSession, base_dir: str, n: int = 5, root: str | None = None) -> DataFrame:
    """Write the round-robin layout and return its rows with their fragment."""
    path = os.path.join(root or shared_dir(spark, "round_robin_partition"), "round_robin")
    P.write_layout(P.round_robin_partition(read_table(spark, base_dir, "ratings"), n), path,
                   P.ROUND_ROBIN, n)
    return P.read_layout(spark, path, RATINGS_SCHEMA).select(*RATING_COLUMNS, "partition_id")


def _new_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = feeds.load_ratings(read_table(spark, base_dir, "rating_feed"))
    return rows.where(F.col("rating").between(0, 5)).select("line_id", *RATING_COLUMNS)


def _append_base(spark: SparkSession, root: str, rows: DataFrame) -> None:
    rows.select(*RATING_COLUMNS).write.mode("append").parquet(os.path.join(root, "base"))


def range_insert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Append the feed's valid ratings to the base table and to the owning range bucket.

    A layout already stored under ``root`` is extended; otherwise the ratings are laid out first.
    """
    root = root or shared_dir(spark, "range_insert")
    range_path = os.path.join(root, "range")
    if not P.has_layout(spark, range_path):
        ratings = read_table(spark, base_dir, "ratings")
        ratings.write.mode("overwrite").parquet(os.path.join(root, "base"))
        P.write_layout(P.range_partition(ratings, 5), range_path, P.RANGE, 5)
    new = _new_ratings(spark, base_dir)
    routed = P.range_append(spark, range_path, new, RATING_COLUMNS)
    _append_base(spark, root, routed)
    return routed.select("line_id", *RATING_COLUMNS, "partition_id")


def round_robin_insert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Append the feed's valid ratings in line order, continuing the stored rotation.

    A layout already stored under ``root`` is extended; otherwise the ratings are laid out first.
    """
    root = root or shared_dir(spark, "round_robin_insert")
    rr_path = os.path.join(root, "round_robin")
    if not P.has_layout(spark, rr_path):
        ratings = read_table(spark, base_dir, "ratings")
        ratings.write.mode("overwrite").parquet(os.path.join(root, "base"))
        P.write_layout(P.round_robin_partition(ratings, 5), rr_path, P.ROUND_ROBIN, 5)
    new = _new_ratings(spark, base_dir)
    routed = P.round_robin_append(spark, rr_path, new, [F.col("line_id")], RATING_COLUMNS)
    _append_base(spark, root, routed)
    return routed.select("line_id", *RATING_COLUMNS, "partition_id")


def range_query(spark: SparkSession, base_dir: str, lo: float = 1.5, hi: float = 3.5,
                root: str | None = None) -> DataFrame:
    """Ratings in [lo, hi] from both layouts, tagged with their fragment."""
    range_path, rr_path = _layouts(spark, base_dir, root=root)
    return P.lookup(spark, range_path, rr_path, lo, hi, RATINGS_SCHEMA)


def point_query(spark: SparkSession, base_dir: str, value: float = 0.5, root: str | None = None) -> DataFrame:
    """Ratings equal to value from both layouts, tagged with their fragment."""
    range_path, rr_path = _layouts(spark, base_dir, root=root)
    return P.point_lookup(spark, range_path, rr_path, value, RATINGS_SCHEMA)


def partition_summary(spark: SparkSession, base_dir: str, n: int = 5, root: str | None = None) -> DataFrame:
    """Bounds, row counts and next slot of every fragment of both layouts."""
    range_path, rr_path = _layouts(spark, base_dir, n, root)
    return P.partition_summary(spark, range_path, rr_path)


def verify_partitions(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Completeness, disjointness and reconstruction of both layouts against the base rows."""
    ratings = read_table(spark, base_dir, "ratings")
    range_path, rr_path = _layouts(spark, base_dir, n)
    in_domain = ratings.where(F.col("rating").isNotNull() & F.col("rating").between(0, 5))
    ranged = P.verify_layout(in_domain, P.read_layout(spark, range_path, RATINGS_SCHEMA), P.RANGE)
    dealt = P.verify_layout(ratings, P.read_layout(spark, rr_path, RATINGS_SCHEMA), P.ROUND_ROBIN)
    return ranged.unionByName(dealt)


def balanced_range_bounds(spark: SparkSession, base_dir: str, n: int = 16) -> DataFrame:
    """Equal-count buckets on the skewed rating timestamps."""
    return P.balanced_range_bounds(read_table(spark, base_dir, "ratings"), "timestamp", n)


def fragment_lookup(spark: SparkSession, base_dir: str, lo: float = 1.5, hi: float = 3.5,
                    value: float = 0.5, root: str | None = None) -> DataFrame:
    """Range and point lookups over both layouts; hits are appended to two text outputs.

    ``<root>/range_output`` and ``<root>/point_output`` receive
    'fragment,userid,movieid,rating' lines; reruns append.
    """
    root = root or shared_dir(spark, "fragment_lookup")
    range_path, rr_path = _layouts(spark, base_dir, 5, root)
    ranged = P.lookup(spark, range_path, rr_path, lo, hi, RATINGS_SCHEMA)
    point = P.point_lookup(spark, range_path, rr_path, value, RATINGS_SCHEMA)
    write_csv(ranged, os.path.join(root, "range_output"), mode="append")
    write_csv(point, os.path.join(root, "point_output"), mode="append")
    return (ranged.select(F.lit("range").alias("lookup"), F.col("partition").alias("fragment"),
                          "userid", "movieid", "rating")
            .unionByName(point.select(F.lit("point").alias("lookup"), F.col("partition").alias("fragment"),
                                      "userid", "movieid", "rating")))


def ratings_fragmentation(spark: SparkSession, base_dir: str, n: int = 5, root: str | None = None) -> DataFrame:
    """Load the raw feed and lay the accepted ratings out as n range and n round-robin fragments.

    Writes under ``root``: ``ratings`` (accepted lines), ``range`` and
    ``round_robin`` layouts with their descriptions, and ``quarantine``
    (line_id, line, reason) for rejected lines.  Returns one row per accepted
    line with both fragment numbers.
    """
    root = root or shared_dir(spark, "ratings_fragmentation")
    marked = feeds.mark_resent(feeds.parse_feed(read_table(spark, base_dir, "rating_feed")))
    marked.where(F.col("reason").isNotNull()).select("line_id", "line", "reason").write.mode(
        "overwrite").parquet(os.path.join(root, "quarantine"))
    kept = marked.where(F.col("reason").isNull()).select("line_id", *RATING_COLUMNS)
    kept.write.mode("overwrite").parquet(os.path.join(root, "ratings"))
    loaded = spark.read.parquet(os.path.join(root, "ratings"))
    dealt = P.round_robin_partition(loaded, n, [F.col("line_id")])
    both = (dealt.withColumnRenamed("partition_id", "rr_part")
            .withColumn("range_part", P.range_bucket("rating", P.range_bounds(n))))
    both.write.mode("overwrite").parquet(os.path.join(root, "assignments"))
    assigned = spark.read.parquet(os.path.join(root, "assignments"))
    P.write_layout(assigned.select("line_id", *RATING_COLUMNS, F.col("range_part").alias("partition_id")),
                   os.path.join(root, "range"), P.RANGE, n)
    P.write_layout(assigned.select("line_id", *RATING_COLUMNS, F.col("rr_part").alias("partition_id")),
                   os.path.join(root, "round_robin"), P.ROUND_ROBIN, n)
    return assigned.select("line_id", *RATING_COLUMNS, "range_part", "rr_part")


def fragment_store_upkeep(spark: SparkSession, base_dir: str, store: str | None = None, n: int = 5,
                          low: float = 1.5, high: float = 3.5) -> DataFrame:
    """Store both layouts, append the feed month by month, and look up a range after each batch.

    Batch 0 holds the ratings; each UTC month of arrival with valid feed lines is one more.
    A store that exists is brought up to date: every batch replaces itself.
    """
    store = store or shared_dir(spark, "fragment_store")
    ratings = read_table(spark, base_dir, "ratings")
    fragment_store.append_batch(store, 0, ratings, P.round_robin_order(ratings), RATING_COLUMNS, n)
    month = F.date_format(F.date_from_unix_date(F.floor(F.unix_timestamp("received_at") / 86400).cast("int")), "yyyy-MM")
    new = feeds.load_ratings(read_table(spark, base_dir, "rating_feed")).where(F.col("rating").between(0, 5)).withColumn("month", month)
    for i, row in enumerate(new.select("month").distinct().orderBy("month").collect(), 1):
        fragment_store.append_batch(store, i, new.where(F.col("month") == row.month), [F.col("line_id")], RATING_COLUMNS, n)
    return fragment_store.history(spark, store, "userid long, movieid long, rating double, timestamp long", low, high, n)
