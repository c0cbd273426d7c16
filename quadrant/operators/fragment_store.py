"""Range and round-robin fragments of ratings that grow batch by batch.

Each try to store a batch writes folders of its own and then one row in the store's log,
which names the folders and the rows stored.  Readers follow the last log row of each
batch.  A batch that is repeated, after a crash or not, therefore replaces itself, and a
half-written one is never seen.  Stored fragments are not rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrant.operators import partitioning as P

LOG = "batch int, entry int, attempt string, rows long"
LAYOUTS = (P.RANGE, P.ROUND_ROBIN)


def batches(spark: SparkSession, store: str) -> list:
    """The valid log row of every stored batch, in order; one row a batch, so it stays small."""
    try:
        rows = spark.read.schema(LOG).json(f"{store}/log").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted({r.batch: r for r in sorted(rows, key=lambda r: r.entry)}.values(), key=lambda r: r.batch)


def append_batch(store: str, batch: int, rows: DataFrame, order: list[Column], columns: list[str], n: int = 5) -> int:
    """Add ``columns`` of ``rows`` to both layouts as number ``batch``; the next round-robin slot after it.

    Ratings go to the range bucket that owns them, and in ``order`` to the round-robin
    fragments, from the slot after all earlier batches.  Batches are stored in ascending order.
    """
    spark = rows.sparkSession
    stored = batches(spark, store)
    before = sum(r.rows for r in stored if r.batch < batch)
    attempt, dealt = uuid.uuid4().hex, P.round_robin_partition(rows, n, order, start=before % n)
    for layout, routed in ((P.RANGE, P.range_partition(rows, n)), (P.ROUND_ROBIN, dealt)):
        routed.select(*columns, "partition_id").write.partitionBy("partition_id").parquet(_folder(store, layout, batch, attempt))
    added = spark.read.parquet(_folder(store, P.ROUND_ROBIN, batch, attempt)).count() if not rows.isEmpty() else 0
    entry = max([r.entry for r in stored], default=0) + 1
    spark.createDataFrame([(batch, entry, attempt, added)], LOG).coalesce(1).write.mode("append").json(f"{store}/log")
    return (before + added) % n


def _folder(store: str, layout: str, batch: int, attempt: str) -> str:
    return f"{store}/{layout}/batch={batch}/attempt={attempt}"


def read_fragments(spark: SparkSession, store: str, layout: str, schema: str) -> DataFrame:
    """All stored rows of a layout (``schema``) with their batch and partition_id."""
    paths = [_folder(store, layout, r.batch, r.attempt) for r in batches(spark, store) if r.rows]
    whole = f"{schema}, batch int, attempt string, partition_id int"
    if not paths:
        return spark.createDataFrame([], whole).drop("attempt")
    return spark.read.schema(whole).option("basePath", f"{store}/{layout}").parquet(*paths).drop("attempt")


def history(spark: SparkSession, store: str, schema: str, low: float, high: float, n: int = 5) -> DataFrame:
    """batch, layout, partition_id, rows_added, rows_stored and hits (stored ratings in [low, high]) after each batch."""
    numbers = [r.batch for r in batches(spark, store)]
    grid = spark.createDataFrame([(b, layout, i) for b in numbers for layout in LAYOUTS for i in range(n)],
                                 "batch int, layout string, partition_id int")
    parts = [read_fragments(spark, store, layout, schema).groupBy("batch", F.lit(layout).alias("layout"), "partition_id")
             .agg(F.count(F.lit(1)).alias("added"), F.count_if(F.col("rating").between(low, high)).alias("hits")) for layout in LAYOUTS]
    so_far = Window.partitionBy("layout", "partition_id").orderBy("batch")
    both = grid.join(parts[0].unionByName(parts[1]), ["batch", "layout", "partition_id"], "left").fillna(0, ["added", "hits"])
    return both.select("batch", "layout", "partition_id", F.col("added").alias("rows_added"), F.sum("added").over(so_far).alias("rows_stored"),
                       F.sum("hits").over(so_far).alias("hits"))
