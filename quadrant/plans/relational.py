"""Whole-table sort and equi-join jobs with text export and missing-row reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators import relational as R
from quadrant.session import shared_dir
from quadrant.sources.sinks import export_tsv
from quadrant.sources.tables import read_table


def parallel_sort(spark: SparkSession, base_dir: str, column: str = "rating",
                  drop_nulls: bool = False) -> DataFrame:
    """The ratings ascending on one column with their 1-based position."""
    return R.parallel_sort(read_table(spark, base_dir, "ratings"), column, drop_nulls)


def parallel_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """tags joined to taginfo on tagid, all columns of both sides."""
    return R.parallel_join(read_table(spark, base_dir, "tags"), read_table(spark, base_dir, "taginfo"),
                           "tagid", "tagid")


def missing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """tags rows whose tagid is absent from the tags-taginfo join output."""
    tags = read_table(spark, base_dir, "tags")
    joined = R.parallel_join(tags, read_table(spark, base_dir, "taginfo"), "tagid", "tagid")
    return R.missing_rows(tags, joined, "tagid")


def parallel_sort_job(spark: SparkSession, base_dir: str, column: str = "rating",
                      root: str | None = None) -> DataFrame:
    """Sort the ratings into ``<root>/sorted``, export ``<root>/sorted_tsv`` and report
    input rows absent from the output in ``<root>/missing``."""
    root = root or shared_dir(spark, "parallel_sort_job")
    ratings = read_table(spark, base_dir, "ratings")
    R.parallel_sort(ratings, column).write.mode("overwrite").parquet(os.path.join(root, "sorted"))
    stored = spark.read.parquet(os.path.join(root, "sorted"))
    export_tsv(stored.orderBy("position"), os.path.join(root, "sorted_tsv"))
    absent = ratings.exceptAll(stored.drop("position"))
    absent.write.mode("overwrite").parquet(os.path.join(root, "missing"))
    return stored


def parallel_join_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Join ratings to movies into ``<root>/joined``, export it tab-separated and list
    ratings whose movie is absent from the output in ``<root>/missing``."""
    root = root or shared_dir(spark, "parallel_join_job")
    ratings = read_table(spark, base_dir, "ratings")
    joined = R.parallel_join(ratings, read_table(spark, base_dir, "movies"), "movieid", "movieid")
    joined.write.mode("overwrite").parquet(os.path.join(root, "joined"))
    stored = spark.read.parquet(os.path.join(root, "joined"))
    export_tsv(stored, os.path.join(root, "joined_tsv"))
    R.missing_rows(ratings, stored, "movieid").write.mode("overwrite").parquet(os.path.join(root, "missing"))
    return stored
