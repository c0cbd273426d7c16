"""The operators of this package applied to whole tables of a table folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.llm import (centroids, exact_index, jaccard_join, languages, lexicon, line_rules, near_duplicates, packed_ids,
                          packing, quality_model, repeats, resampling, warc)
from quadrant.llm.encoding import tokenizer_file, use_small_arrow_batches
from quadrant.session import shared_dir

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_small_arrow_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents in the bit-packed store, checked by reading them back."""
    path = shared_dir(spark, "token-ids")
    packed_ids.write_ids(_table(spark, folder, "documents"), path, tokenizer_file(BYTE_BPE), end_id=2)
    return packed_ids.read_digests(spark, path).withColumnRenamed("key", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its training sequence and place there."""
    return packing.pack_pieces(packing.token_pieces(_table(spark, folder, "documents"), tokenizer_file(WORD_BPE)))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents through the frequent-word lexicon, and the text decoded from them."""
    return lexicon.encode(_table(spark, folder, "documents"), tokenizer_file(BYTE_BPE), digests=True)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents against a fresh digest index: the row that stays, group size and digest."""
    index = "digest_index_" + uuid.uuid4().hex
    return exact_index.add_batch(_table(spark, folder, "documents"), index)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of all documents after line-by-line cleaning."""
    return line_rules.clean(_table(spark, folder, "documents")).drop("cleaned_text")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back, one row per capture."""
    path = shared_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.captures(spark, path).drop("capture")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents grouped by links of at least 80 % similarity over four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from four of five folds."""
    docs = _table(spark, folder, "documents")
    model = languages.train(docs.where(_fold(5) != 0))
    return languages.identify(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def trained_quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality_model.Model:
    """The model learned from the labels outside the held-out fold."""
    return quality_model.train(docs, _table(spark, folder, "labels").where(_fold(3) != 1))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of all documents, learned from two of three folds of the labels."""
    docs = _table(spark, folder, "documents")
    return quality_model.score(docs, trained_quality_model(spark, docs, folder)).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What all documents lose to passages of 200 bytes or more that also occur elsewhere."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).drop("kept_text")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents weighted towards the benchmark texts, and the 5 % drawn by those weights."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All complete embeddings in eight clusters, with distances and inertias."""
    return centroids.cluster(_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents grouped by links of at least 85 % similarity, found by a join on rare four-word n-grams."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), words=4, percent=85)
