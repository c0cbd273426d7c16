"""Exact, consecutive row positions in a total order without a single-task window.

``row_number() OVER (ORDER BY ...)`` without a partition clause moves every row
into one task.  Instead the frame is range-partitioned and sorted by Spark (the
sampled bounds cover the whole composite key, so one hot leading value still
spreads over many tasks), each row gets its partition number and index inside
the partition, and a table of partition sizes (one row per partition) turns
those into global positions.  The sorted frame is checkpointed first, so the
partition numbers cannot change between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.session import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based long ``name``: each row's place in ``order``."""
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_id", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_id"), _INDEX_BITS)
    index = F.col("_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition of ``ordered``: bounded by the partition count
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    positioned = ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return positioned.withColumn(name, F.col("_offset") + index + 1).drop("_id", "_part", "_offset")
