"""Whole-table sort, equi-join with clash-safe column names, and missing-row reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.operators.ordering import with_positions


def parallel_sort(df: DataFrame, column: str, drop_nulls: bool = False) -> DataFrame:
    """All rows ascending by ``column`` (nulls last, or dropped), with a 1-based ``position``.

    Spark range-partitions on sampled bounds and sorts each partition; the
    positions come from partition sizes, never from a single-task window.
    Order among equal values is free, so a hash of the whole row follows the
    key in the sort: a column with few distinct values (or one very common
    value) still spreads over all partitions instead of one task per value.
    """
    if drop_nulls:
        df = df.where(F.col(column).isNotNull())
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    positioned = with_positions(df, [F.col(column).asc_nulls_last(), spread])
    return positioned.select("position", *df.columns)


def parallel_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  suffix: str = "_right") -> DataFrame:
    """Inner equi-join keeping every match: all left columns, then all right columns.

    A right column whose name is also a left column gets ``suffix``.  Null keys
    never match.  Spark picks broadcast or sort-merge from measured sizes and
    splits skewed keys at run time.
    """
    renamed = {c: (c + suffix if c in left.columns else c) for c in right.columns}
    r = right.select(*[F.col(c).alias(renamed[c]) for c in right.columns])
    joined = left.join(r, left[left_key] == r[renamed[right_key]], "inner")
    return joined.select(*[left[c] for c in left.columns], *[r[renamed[c]] for c in right.columns])


def missing_rows(expected: DataFrame, output: DataFrame, key: str, output_key: str | None = None) -> DataFrame:
    """Expected rows whose key does not occur in ``output`` (null keys are always listed).

    The output's keys are de-duplicated first, so the anti-join compares against
    one row per key.
    """
    keys = output.select(F.col(output_key or key).alias("_k")).distinct()
    return expected.join(keys, expected[key] == keys["_k"], "left_anti")
