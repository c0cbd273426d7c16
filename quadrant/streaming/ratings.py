"""Streaming ratings feed: routing into fragment layouts and the current-ratings upsert."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.operators.ordering import with_positions
from quadrant.operators.partitioning import range_bounds, range_bucket
from quadrant.operators.ratings import latest_ratings
from quadrant.operators.upsert import append_changes, read_current, read_table_if_exists
from quadrant.sources.feeds import parse_feed
from quadrant.sources.tables import SCHEMAS
from quadrant.streaming.common import read_stream, write_batch_partition

FEED = SCHEMAS["rating_feed"]
COLUMNS = ["line_id", "userid", "movieid", "rating", "timestamp"]


def start_rating_upsert(spark: SparkSession, source: str, root: str, available_now: bool = True):
    """Keep ``<root>/current``: per (user, movie) the rating with the greatest timestamp
    written in the line (ties: the higher rating), whatever the arrival order.

    Merged on read like the trip ingest: each batch appends its latest rating
    per pair to the change log under its own batch folder.
    """
    table = os.path.join(root, "current")

    def apply(batch: DataFrame, batch_id: int) -> None:
        valid = parse_feed(batch).where(F.col("reason").isNull())
        rows = latest_ratings(valid.select("userid", "movieid", "rating", "timestamp"))
        append_changes(rows, table, batch_id, ["userid", "movieid"], ["timestamp", "rating"])

    writer = (read_stream(spark, source, FEED).writeStream.foreachBatch(apply)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_ratings(spark: SparkSession, root: str) -> DataFrame:
    current = read_current(spark, os.path.join(root, "current"), ["userid", "movieid"], ["timestamp", "rating"])
    if current is None:
        return spark.createDataFrame([], "userid long, movieid long, rating double, timestamp long")
    return current.select("userid", "movieid", "rating", "timestamp")


TEXT_BUCKETS = 256


def _text_bucket() -> F.Column:
    return F.pmod(F.xxhash64("line"), F.lit(TEXT_BUCKETS)).cast("int")


def start_feed_routing(spark: SparkSession, source: str, root: str, n: int = 5,
                       available_now: bool = True):
    """Route each accepted feed line to its range bucket and round-robin fragment.

    Lines arrive in line_id order.  Rejected: unparsable lines, ratings outside
    [0, 5], and re-sends (text equal to an earlier line's, found against the
    texts of earlier batches and the smallest line_id inside the batch).  The
    j-th accepted line overall goes to fragment (j - 1) mod n.

    State kept under ``root`` beside the checkpoint, all written per batch and
    replaced on replay: ``texts`` (seen line texts, partitioned by a hash
    bucket of the text so that a batch's look-up reads only the buckets its
    own texts fall in), ``progress`` (accepted
    lines before and in each batch, i.e. the next round-robin slot),
    ``routed`` (accepted lines with both fragment numbers), the two layouts
    ``range`` and ``round_robin`` partitioned by fragment, and ``quarantine``.
    """
    paths = {k: os.path.join(root, k) for k in
             ("texts", "progress", "routed", "range", "round_robin", "quarantine")}
    bounds = range_bounds(n)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        parsed = parse_feed(batch)
        earlier = read_table_if_exists(spark_, paths["texts"])
        first = (parsed.where(F.col("line").isNotNull()).groupBy("line")
                 .agg(F.min("line_id").alias("_first"))
                 .withColumn("bucket", _text_bucket())).persist()
        marked = parsed.join(first.drop("bucket"), "line", "left")
        if earlier is not None:
            # at most TEXT_BUCKETS ids: only those partitions of the history are read
            touched = [r[0] for r in first.select("bucket").distinct().collect()]
            seen = (earlier.where((F.col("batch_id") < batch_id) & F.col("bucket").isin(touched))
                    .join(first.select("bucket", "line"), ["bucket", "line"], "left_semi")
                    .select("line").distinct().withColumn("_seen", F.lit(True)))
            marked = marked.join(seen, "line", "left")
        else:
            marked = marked.withColumn("_seen", F.lit(None).cast("boolean"))
        resent = (F.col("line_id") > F.col("_first")) | F.col("_seen").isNotNull()
        marked = marked.withColumn(
            "reason", F.when(F.col("reason").isNull() & resent, F.lit("resent")).otherwise(F.col("reason"))
        ).persist()
        (first.select("bucket", "line", F.lit(int(batch_id)).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(paths["texts"]))
        write_batch_partition(marked.where(F.col("reason").isNotNull()).select("line_id", "line", "reason"),
                              paths["quarantine"], batch_id)
        accepted = marked.where(F.col("reason").isNull()).select(*COLUMNS)
        progress = read_table_if_exists(spark_, paths["progress"])
        before = 0
        if progress is not None:
            prior = progress.where(F.col("batch_id") < batch_id).agg(F.sum("accepted")).first()[0]
            before = int(prior or 0)
        routed = (with_positions(accepted, [F.col("line_id")], "_j")
                  .withColumn("rr_part", F.pmod(F.col("_j") - 1 + F.lit(before), F.lit(n)).cast("int"))
                  .withColumn("range_part", range_bucket("rating", bounds))
                  .drop("_j"))
        write_batch_partition(routed, paths["routed"], batch_id)
        stored = spark_.read.parquet(os.path.join(paths["routed"], f"batch_id={int(batch_id)}"))
        for layout, part in (("range", "range_part"), ("round_robin", "rr_part")):
            (stored.select(*COLUMNS, F.col(part).alias("partition_id"), F.lit(int(batch_id)).alias("batch_id"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("partition_id", "batch_id").parquet(paths[layout]))
        count = stored.count()
        next_slot = (before + count) % n
        write_batch_partition(
            spark_.createDataFrame([(before, count, next_slot)], "before long, accepted long, next_slot int"),
            paths["progress"], batch_id)
        marked.unpersist()
        first.unpersist()

    writer = (read_stream(spark, source, FEED).writeStream.foreachBatch(apply)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def routed_lines(spark: SparkSession, root: str) -> DataFrame:
    routed = read_table_if_exists(spark, os.path.join(root, "routed"))
    if routed is None:
        return spark.createDataFrame([], "line_id long, userid long, movieid long, rating double, "
                                         "timestamp long, range_part int, rr_part int")
    return routed.select(*COLUMNS, "range_part", "rr_part")
