"""Range and round-robin layouts of a ratings table, routed appends and pruned lookups.

A layout is an ordinary parquet dataset partitioned by ``partition_id`` (one
folder per fragment, empty fragments included) with its description in the
hidden ``_layout`` folder beside the data: kind, n, bounds, row count and the
next round-robin slot.  Lookups read the description and prune fragments
through a filter on the partition column.
"""

from __future__ import annotations

import json
import math
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrant.operators.ordering import with_positions

RANGE, ROUND_ROBIN = "range", "round_robin"
RANGE_TAG, ROUND_ROBIN_TAG = "RangeRatingsPart", "RoundRobinRatingsPart"
RATING_DOMAIN = (0.0, 5.0)


def range_bounds(n: int, lo: float = RATING_DOMAIN[0], hi: float = RATING_DOMAIN[1]) -> list[float]:
    """n + 1 bounds lo + (hi - lo) * i / n, the last pinned to hi exactly."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return [lo + (hi - lo) * i / n for i in range(n)] + [hi]


def bucket_of(value: float, bounds: list[float]) -> int | None:
    """Bucket of one value: 0 holds [b0, b1], bucket i > 0 holds (b_i, b_i+1]."""
    if value is None or math.isnan(value) or value < bounds[0] or value > bounds[-1]:
        return None
    for i in range(len(bounds) - 1):
        if value <= bounds[i + 1]:
            return i
    return len(bounds) - 2


def range_bucket(col: Column | str, bounds: list[float]) -> Column:
    """Bucket id of a column under ``bounds``; null outside [b0, bn] or for null.

    An arithmetic guess is corrected against the literal bounds, so the rule is
    exact for any n without an n-way CASE.
    """
    col = F.col(col) if isinstance(col, str) else col
    n = len(bounds) - 1
    lo, hi = bounds[0], bounds[-1]
    b = F.array(*[F.lit(float(v)) for v in bounds])
    guess = F.least(F.greatest(F.ceil((col - lo) * n / (hi - lo)) - 1, F.lit(0)), F.lit(n - 1)).cast("int")
    lower = F.element_at(b, guess + 1)
    upper = F.element_at(b, guess + 2)
    fixed = (F.when((guess > 0) & (col <= lower), guess - 1)
             .when((guess < n - 1) & (col > upper), guess + 1)
             .otherwise(guess))
    return F.when(col.isNotNull() & ~F.isnan(col) & col.between(lo, hi), fixed).cast("int")


def round_robin_order(df: DataFrame) -> list[Column]:
    """The fixed dealing order of ratings rows."""
    return [F.col("userid").asc_nulls_first(), F.col("movieid").asc_nulls_first(),
            F.col("timestamp").asc_nulls_first(), F.col("rating").asc_nulls_first()]


def range_partition(ratings: DataFrame, n: int = 5) -> DataFrame:
    """Rows with a rating in [0, 5] and their bucket id."""
    pid = range_bucket("rating", range_bounds(n))
    return ratings.withColumn("partition_id", pid).where(F.col("partition_id").isNotNull())


def round_robin_partition(ratings: DataFrame, n: int = 5, order: list[Column] | None = None,
                          start: int = 0) -> DataFrame:
    """All rows; the k-th row in ``order`` goes to fragment (start + k - 1) mod n."""
    positioned = with_positions(ratings, order or round_robin_order(ratings), "_k")
    pid = F.pmod(F.col("_k") - 1 + F.lit(start), F.lit(n)).cast("int")
    return positioned.withColumn("partition_id", pid).drop("_k")


# ---------------------------------------------------------------------------
# stored layouts

def _meta_path(path: str) -> str:
    return os.path.join(path, "_layout")


def save_layout_info(spark: SparkSession, path: str, info: dict) -> None:
    spark.createDataFrame([(json.dumps(info),)], "info string").coalesce(1).write.mode(
        "overwrite").text(_meta_path(path))


def layout_info(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(_meta_path(path)).first()[0])


def has_layout(spark: SparkSession, path: str) -> bool:
    """Whether a finished layout is stored at ``path``; its description is written last."""
    try:
        layout_info(spark, path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def write_layout(df: DataFrame, path: str, kind: str, n: int, mode: str = "overwrite",
                 info: dict | None = None) -> dict:
    """Write rows with ``partition_id`` as one folder per fragment and save the description.

    Empty fragments get a folder holding an empty file, so the layout shows all n.
    Returns the saved description (with the stored row count).
    """
    spark = df.sparkSession
    data = df.persist()
    data.write.mode(mode).partitionBy("partition_id").parquet(path)
    empty = spark.createDataFrame([], data.drop("partition_id").schema)
    sizes = {r[0]: r[1] for r in data.groupBy("partition_id").count().collect()}  # a row per fragment
    for i in [i for i in range(n) if i not in sizes and mode != "append"]:
        empty.write.mode("append").parquet(os.path.join(path, f"partition_id={i}"))
    rows = sum(sizes.values())
    data.unpersist()
    previous = layout_info(spark, path).get("rows", 0) if mode == "append" else 0
    full = dict(info or {})
    full.update({"kind": kind, "n": n, "rows": previous + rows})
    if kind == RANGE:
        full.setdefault("bounds", range_bounds(n))
    else:
        full["next_slot"] = full["rows"] % n
    save_layout_info(spark, path, full)
    return full


def read_layout(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("partition_id", T.IntegerType())]))
    return reader.parquet(path)


def range_append(spark: SparkSession, path: str, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Route new rows to the buckets of the stored range layout and append ``columns`` of them.

    Rows outside the layout's domain are ignored.  Returns the routed rows with
    all their columns and ``partition_id``.
    """
    info = layout_info(spark, path)
    routed = (rows.withColumn("partition_id", range_bucket("rating", info["bounds"]))
              .where(F.col("partition_id").isNotNull())).persist()
    write_layout(routed.select(*columns, "partition_id"), path, RANGE, info["n"], mode="append", info=info)
    return routed


def round_robin_append(spark: SparkSession, path: str, rows: DataFrame, order: list[Column],
                       columns: list[str]) -> DataFrame:
    """Continue the rotation: the j-th new row (in ``order``) goes to (C + j - 1) mod n,
    C being the rows already stored.  The saved next slot becomes (C + new rows) mod n."""
    info = layout_info(spark, path)
    routed = round_robin_partition(rows, info["n"], order, start=info["rows"]).persist()
    write_layout(routed.select(*columns, "partition_id"), path, ROUND_ROBIN, info["n"],
                 mode="append", info=info)
    return routed


def buckets_meeting(bounds: list[float], lo: float, hi: float) -> list[int]:
    """Range buckets whose closed interval meets [lo, hi]."""
    if lo > hi:
        return []
    return [i for i in range(len(bounds) - 1) if bounds[i] <= hi and lo <= bounds[i + 1]]


def lookup(spark: SparkSession, range_path: str, rr_path: str, lo: float, hi: float,
           schema: T.StructType | None = None) -> DataFrame:
    """partition, userid, movieid, rating of rows with lo <= rating <= hi in both layouts.

    The range layout is read only for buckets that can hold a match; the rating
    predicate is pushed into the parquet scan of both.
    """
    info = layout_info(spark, range_path)
    ids = buckets_meeting(info["bounds"], lo, hi)
    match = F.col("rating").between(float(lo), float(hi))
    ranged = (read_layout(spark, range_path, schema)
              .where(F.col("partition_id").isin(ids) & match)
              .select(F.concat(F.lit(RANGE_TAG), F.col("partition_id").cast("string")).alias("partition"),
                      "userid", "movieid", "rating"))
    dealt = (read_layout(spark, rr_path, schema).where(match)
             .select(F.concat(F.lit(ROUND_ROBIN_TAG), F.col("partition_id").cast("string")).alias("partition"),
                     "userid", "movieid", "rating"))
    return ranged.unionByName(dealt)


def point_lookup(spark: SparkSession, range_path: str, rr_path: str, value: float,
                 schema: T.StructType | None = None) -> DataFrame:
    """Rows with rating = value: one range bucket (the owner of value) and every fragment."""
    info = layout_info(spark, range_path)
    owner = bucket_of(value, info["bounds"])
    ids = [] if owner is None else [owner]
    match = F.col("rating") == F.lit(float(value))
    ranged = (read_layout(spark, range_path, schema).where(F.col("partition_id").isin(ids) & match)
              .select(F.concat(F.lit(RANGE_TAG), F.col("partition_id").cast("string")).alias("partition"),
                      "userid", "movieid", "rating"))
    dealt = (read_layout(spark, rr_path, schema).where(match)
             .select(F.concat(F.lit(ROUND_ROBIN_TAG), F.col("partition_id").cast("string")).alias("partition"),
                     "userid", "movieid", "rating"))
    return ranged.unionByName(dealt)


SUMMARY_SCHEMA = T.StructType([
    T.StructField("layout", T.StringType()), T.StructField("partition_id", T.IntegerType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
    T.StructField("next_slot", T.IntegerType())])


def partition_summary(spark: SparkSession, range_path: str, rr_path: str) -> DataFrame:
    """layout, partition_id, lower, upper, row_count, next_slot for every fragment of both layouts."""
    r_info, rr_info = layout_info(spark, range_path), layout_info(spark, rr_path)
    b = r_info["bounds"]
    described = [(RANGE, i, float(b[i]), float(b[i + 1]), None) for i in range(r_info["n"])]
    described += [(ROUND_ROBIN, i, None, None, int(rr_info["next_slot"])) for i in range(rr_info["n"])]
    frags = spark.createDataFrame(described, SUMMARY_SCHEMA)
    counts = (read_layout(spark, range_path).groupBy("partition_id").count().withColumn("layout", F.lit(RANGE))
              .unionByName(read_layout(spark, rr_path).groupBy("partition_id").count()
                           .withColumn("layout", F.lit(ROUND_ROBIN))))
    return (frags.join(counts, ["layout", "partition_id"], "left")
            .select("layout", "partition_id", "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).alias("row_count"), "next_slot"))


def verify_layout(base: DataFrame, stored: DataFrame, layout: str) -> DataFrame:
    """Compare base rows and stored fragments as multisets of rows.

    One aggregation over the union: per distinct row, copies in the base,
    copies stored and the number of fragments holding it.
    """
    cols = base.columns
    tagged = (base.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_s"),
                          F.lit(None).cast("int").alias("_p"))
              .unionByName(stored.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_s"),
                                         F.col("partition_id").alias("_p"))))
    # rows per (row value, fragment) first, then per row value: two combinable aggregations
    per_frag = tagged.groupBy(*cols, "_p").agg(F.sum("_b").alias("b"), F.sum("_s").alias("s"))
    per_row = per_frag.groupBy(*cols).agg(F.sum("b").alias("b"), F.sum("s").alias("s"),
                                          F.count("_p").alias("frags"))
    return per_row.agg(
        F.sum("b").alias("base_rows"), F.sum("s").alias("stored_rows"),
        F.sum(F.greatest(F.col("b") - F.col("s"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("s") - F.col("b"), F.lit(0))).alias("extra_rows"),
        F.sum(F.greatest(F.col("frags") - F.greatest(F.col("b"), F.lit(1)), F.lit(0))).alias("multi_rows"),
    ).select(F.lit(layout).alias("layout"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
               for c in ("base_rows", "stored_rows", "missing_rows", "extra_rows", "multi_rows")]
             ).withColumn("ok", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)
                          & (F.col("multi_rows") == 0))


def balanced_range_bounds(df: DataFrame, column: str = "timestamp", n: int = 16,
                          accuracy: int = 100_000) -> DataFrame:
    """partition_id, lower, upper, row_count: n buckets of about equal size on ``column``.

    Inner bounds are approximate quantiles (rank error at most 1/accuracy of
    the rows, far inside the allowed 10 % of a bucket); counts are exact.
    Buckets are [lower, upper) except the last, which is closed.
    """
    probs = [i / n for i in range(1, n)]
    stats = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                   F.percentile_approx(column, probs, accuracy).alias("q")).first()
    if stats["lo"] is None:
        return df.sparkSession.createDataFrame([], "partition_id int, lower long, upper long, row_count long")
    bounds = [stats["lo"], *list(stats["q"] or []), stats["hi"]]
    for i in range(1, len(bounds)):
        bounds[i] = max(bounds[i], bounds[i - 1])
    c = F.col(column)
    # number of inner bounds <= value; the maximum itself stays in the last bucket
    pid = sum(F.when(c >= F.lit(b), 1).otherwise(0) for b in bounds[1:-1]) if n > 1 else F.lit(0)
    counts = df.where(c.isNotNull()).groupBy(pid.alias("partition_id")).agg(
        F.count(F.lit(1)).alias("row_count"))
    described = df.sparkSession.createDataFrame(
        [(i, int(bounds[i]), int(bounds[i + 1])) for i in range(n)],
        "partition_id int, lower long, upper long")
    return (described.join(counts, "partition_id", "left")
            .select("partition_id", "lower", "upper",
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")))
