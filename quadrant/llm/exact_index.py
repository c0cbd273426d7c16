"""Exact duplicates by a persistent index of text digests.

The index is a table bucketed and sorted by digest, with the key that stays and
the number of rows seen for each.  A new batch is reduced to one row per digest,
deduplicated against the index by a sort-merge anti-join that reads the index in
its stored order, and appended.  Rows are gathered per digest and slice of the
keys, so a text that fills a third of a batch is still spread over many tasks.

Texts are equal when identical; a null text counts as empty.  The largest key of
a batch stays, unless the index knows the text already.  Of rows with equal text
and key one stays.  A null key stays only where no row of its text has a key.  An
empty batch changes nothing; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrant.session import shared_dir

SLICES = 1024


def digest(text: str) -> F.Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def add_batch(docs: DataFrame, index: str, *, key: str = "doc_id", text: str = "text", buckets: int | None = None) -> DataFrame:
    """Add the documents to the table ``index`` and return a verdict for each row.

    Result: key, keep_id, group_size (rows of this batch with the text), kept, text_sha256.
    ``buckets`` sets the bucket count of a new index, by default the session's shuffle partitions.
    """
    spark = docs.sparkSession
    path = shared_dir(spark, "digests")
    rows = docs.select(F.col(key).alias("key"), digest(text).alias("digest"))
    (rows.groupBy("digest", F.pmod(F.xxhash64("key"), F.lit(SLICES)).alias("slice"))
     .agg(F.sort_array(F.collect_list(F.struct("key"))).alias("keys"))
     .write.parquet(path))
    slices = spark.read.parquet(path)
    groups = slices.groupBy("digest").agg(F.max(F.element_at("keys", -1)["key"]).alias("keep_id"),
                                          F.sum(F.size("keys")).cast("long").alias("group_size"))
    # a new index starts empty, so that its first batch is compared and appended like any other
    (groups.where("false").write.mode("ignore").format("parquet")
     .bucketBy(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), "digest").sortBy("digest").saveAsTable(index))
    known = spark.table(index)
    new = groups.join(known.hint("merge"), "digest", "left_anti")
    earlier = known.select("digest", F.lit(True).alias("earlier"), F.col("keep_id").alias("first_id"))
    groups = (groups.join(earlier, "digest", "left")
              .withColumn("keep_id", F.when(F.col("earlier"), F.col("first_id")).otherwise(F.col("keep_id"))))
    verdicts = shared_dir(spark, "digest-groups")
    groups.select("digest", "keep_id", "group_size", F.coalesce("earlier", F.lit(False)).alias("earlier")).write.parquet(verdicts)
    count = int(next(r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {index}").collect() if r.col_name == "Num Buckets"))
    (new.repartition(count, "digest").write.mode("append").format("parquet")
     .bucketBy(count, "digest").sortBy("digest").saveAsTable(index))
    each = slices.join(spark.read.parquet(verdicts), "digest").select(
        "digest", "keep_id", "group_size", "earlier", "keys", F.posexplode("keys").alias("at", "row"))
    repeated = (F.col("at") > 0) & F.get("keys", F.col("at") - 1)["key"].eqNullSafe(F.col("row.key"))
    kept = F.col("row.key").eqNullSafe(F.col("keep_id")) & ~repeated & ~F.col("earlier")
    return each.select(F.col("row.key").alias(key), "keep_id", "group_size", kept.alias("kept"),
                       F.col("digest").alias("text_sha256"))


def keep_first(docs: DataFrame, index: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    stay = add_batch(docs, index, key=key, text=text).where("kept").select(
        F.col(key).alias("_key"), F.col("text_sha256").alias("_stay"))
    same = Window.partitionBy(key, "_digest").orderBy(F.lit(0))
    found = docs.withColumn("_digest", digest(text)).join(
        stay, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_digest") == F.col("_stay")), "left_semi")
    return found.withColumn("_row", F.row_number().over(same)).where("_row = 1").select(docs.columns)
