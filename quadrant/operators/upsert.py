"""Keyed "latest row wins" merges into a parquet table.

The table is split into hash buckets of its key (a ``_bucket`` partition
column).  A merge reads only the buckets the update touches, keeps the latest
row per key and rewrites just those buckets with dynamic partition overwrite.
Keeping the greatest ordering value is idempotent, so replaying a batch after
a failure gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.session import checkpoint_root


Gathered = dict[str, Callable[[Column], Column]]


def keep_latest(rows: DataFrame, keys: list[str], order: list[str], gathered: Gathered | None = None) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple (compared left to right).

    ``gathered`` names array columns that describe the whole history of a key: the
    arrays of all its rows are joined and reduced by the given function.
    """
    gathered = gathered or {}
    values = [c for c in rows.columns if c not in keys and c not in gathered]
    picked = F.max_by(F.struct(*values), F.struct(*order))
    return (rows.groupBy(*keys).agg(picked.alias("_v"), *[F.flatten(F.collect_list(c)).alias(c) for c in gathered])
            .select(*keys, *[F.col("_v")[c].alias(c) for c in values],
                    *[reduce(F.col(c)).alias(c) for c, reduce in gathered.items()]))


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None if the folder is missing or holds no files yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def merge_latest(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                 order: list[str], buckets: int = 64, unique: bool = False,
                 gathered: Gathered | None = None) -> DataFrame:
    """Upsert ``updates`` into the table at ``path``; returns a frame reading the table.

    ``unique`` promises at most one update row per key, which lets the first
    write of a new table skip the de-duplication.  ``gathered`` is that of
    :func:`keep_latest`.
    """
    checkpoint_root(spark)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    upd = updates.withColumn("_bucket", bucket)
    current = read_table_if_exists(spark, path)
    if current is None:
        merged = upd if unique else keep_latest(upd, keys + ["_bucket"], order, gathered)
    else:
        touched = upd.select("_bucket").distinct()
        # at most ``buckets`` rows, so the broadcast has a fixed bound
        current = current.join(F.broadcast(touched), "_bucket")
        combined = current.unionByName(upd.select(*current.columns))
        # the result replaces files it was computed from: materialise it first
        merged = keep_latest(combined, keys + ["_bucket"], order, gathered).checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(path))
    return spark.read.parquet(path).drop("_bucket")


# ---------------------------------------------------------------------------
# merge on read: an append-only change log per micro-batch plus periodic compaction

def append_changes(updates: DataFrame, path: str, batch_id: int, keys: list[str], order: list[str],
                   unique: bool = False) -> None:
    """Write the batch's latest row per key under ``<path>/log/batch_id=<id>``.

    A replayed batch replaces its own folder, so the log never holds a batch twice.
    The cost of a batch follows the batch, not the table.  ``unique`` promises at most
    one row per key.
    """
    rows = (updates if unique else keep_latest(updates, keys, order)).withColumn("batch_id", F.lit(int(batch_id)))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{path}/log"))


def _folded(base: DataFrame | None) -> int:
    """The last batch that the newest base table holds, -1 without one."""
    last = base.agg(F.max("upto")).first()[0] if base is not None else None
    return -1 if last is None else last


def stored_changes(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All rows of the newest base and the batches after it, which may repeat a key.

    ``before`` leaves out the batches from that one on, unless the base holds them already.
    """
    base, log = (read_table_if_exists(spark, f"{path}/{part}") for part in ("base", "log"))
    if log is None:
        return None
    folded = _folded(base)
    later = F.col("batch_id") > folded
    if before is not None:
        later &= F.col("batch_id") < before
    rows = log.where(later).drop("batch_id")
    if folded >= 0:
        rows = rows.unionByName(base.where(F.col("upto") == folded).drop("upto"))
    return rows


def read_current(spark: SparkSession, path: str, keys: list[str], order: list[str]) -> DataFrame | None:
    """The current table: latest row per key over the newest base and the batches after it."""
    rows = stored_changes(spark, path)
    return None if rows is None else keep_latest(rows, keys, order)


def compact(spark: SparkSession, path: str, keys: list[str], order: list[str]) -> DataFrame:
    """Fold the change log into a new base table, ``<path>/base/upto=<last batch>``.

    Readers then skip the log's folders up to that batch and all older bases.  Both
    stay on disk for readers that are still at work; removing them later is safe.
    """
    current = read_current(spark, path, keys, order)
    if current is None:
        raise ValueError(f"no table at {path}")
    last = spark.read.parquet(f"{path}/log").agg(F.max("batch_id")).first()[0]
    if last is not None and last > _folded(read_table_if_exists(spark, f"{path}/base")):
        (current.withColumn("upto", F.lit(last)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(f"{path}/base"))
    return read_current(spark, path, keys, order)
