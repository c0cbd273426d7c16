"""Connected components of a link table, and tables that cut lineage between steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.session import shared_dir, shuffles_removed


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared folder and read from there."""
    path = shared_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a table that only the steps inside read: its new folder is deleted afterwards."""
    context, path = df.sparkSession.sparkContext, shared_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Join the components that ``links`` (columns a, b: labels) connect.

    ``labels`` maps node to label; the result does so with the smallest label of
    each joined component.  In each pass every label takes its smallest neighbour's
    and follows that one's choice once more, so long chains shrink quickly.  Self-links
    do nothing.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("to")).where("`to` < a")
        further = least.select(F.col("a").alias("to"), F.col("to").alias("further"))
        moves = stored(least.join(further, "to", "left").select("a", F.coalesce("further", "to").alias("to")), "moves")
        labels = stored(labels.join(moves.withColumnRenamed("a", "label"), "label", "left")
                        .select("node", F.coalesce("to", "label").alias("label")), "labels")
        for end in ("a", "b"):
            edges = (edges.join(moves.select(F.col("a").alias(end), "to"), end, "left")
                     .withColumn(end, F.coalesce("to", end)).drop("to"))
        edges = stored(edges.select("a", "b").where("a != b").distinct(), "links")
    return labels
