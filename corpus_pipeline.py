"""Documents to training sequences: filter, remove duplicates and repeats, pack.

Each stage takes (spark, docs, folder) and returns a frame; ``run`` stores it and
hands the stored table to the next one.  All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.llm import exact_index, near_duplicates, packing, quality_model, repeats
from quadrant.llm.components import stored
from quadrant.llm.encoding import tokenizer_file, use_small_arrow_batches
from quadrant.llm.queries import WORD_BPE, trained_quality_model


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_model.keep_good(docs, trained_quality_model(spark, docs, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_index.keep_first(docs, "pipeline_digests_" + uuid.uuid4().hex)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without long passages that occur elsewhere too; ``n_chars`` follows the text."""
    cut = repeats.cut_repeats(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in a training sequence."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file(WORD_BPE)))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    use_small_arrow_batches(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
