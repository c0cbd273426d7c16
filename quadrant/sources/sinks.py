"""Writers: headerless CSV, tab-separated export, named tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite",
              sep: str = ",", null_value: str | None = None) -> None:
    """Headerless CSV.  ``single_file`` is meant for small, already ordered results:
    the rows are gathered into one task, which keeps their order in one file."""
    out = df.coalesce(1) if single_file else df
    # Spark's CSV writer trims values unless told otherwise; text is written as stored
    writer = (out.write.mode(mode).option("header", "false").option("sep", sep)
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if null_value is not None:
        writer = writer.option("nullValue", null_value).option("emptyValue", "")
    writer.csv(path)


def export_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Tab-separated text with \\N for null, the layout database bulk loaders read."""
    write_csv(df, path, mode=mode, sep="\t", null_value="\\N")


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Store ``df`` under ``name`` so later SQL can read it by name.

    kind='view' registers a temporary view (lazy, session-scoped); kind='table'
    writes the rows once (to ``path`` when given) and registers a table over them.
    Returns the frame that reads the stored result by name.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        writer = df.write.mode("overwrite").format("parquet")
        if path is not None:
            writer = writer.option("path", path)
        writer.saveAsTable(name)
    else:
        raise ValueError(f"unknown kind {kind!r}; use 'view' or 'table'")
    return spark.table(name)


def read_csv(spark: SparkSession, path: str, schema, sep: str = ",", null_value: str | None = None) -> DataFrame:
    """Read headerless delimited text with an explicit schema (no inference)."""
    reader = spark.read.schema(schema).option("header", "false").option("sep", sep)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)
