"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


FILES_PER_TRIGGER = 1000  # bounds a micro-batch while a backlog of files is read


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Parquet files arriving under ``source`` (a folder or glob), oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .parquet(source))


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing that folder on replay."""
    from pyspark.sql import functions as F
    (df.withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
