"""Resampling documents towards a target corpus by n-gram importance weights.

Texts are read as UTF-8 bytes: one 256-byte table lower-cases A-Z and blanks every
separator, and splitting at blanks gives the words (digits, letters and all
non-ASCII characters).  The features of a text are its runs of one to three words.
A feature's bucket is the CRC-32 of its bytes; the checksum of a run seeds that of
the run one word longer, so no n-gram is ever put together.

Buckets are counted over all documents and over the target texts.  A bucket's gain is
how much more the target favours it, in thousandths; a document's weight is the sum of
its features' gains.  Adding Gumbel noise, which depends only on the document's key and
the seed, and keeping the highest scores draws documents without replacement in
proportion to their importance.

Null texts and texts without words have no features and weight 0.  Long texts are read
in blocks, so that their words are never all held at once.  Repeated rows and repeated
keys are separate rows, which tie; a null key hashes like an empty one and goes last
among equal scores.  An empty table gives no rows, an empty target favours no bucket
that the documents hold.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.llm.components import stored
from quadrant.llm.encoding import small_batches
from quadrant.operators.ordering import with_positions

BUCKETS = 10_000
BLOCK = 1 << 20  # bytes of a text whose words are held at once
_KEPT = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
TABLE = bytes(b if b in _KEPT else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def features(text: bytes, block: int = BLOCK) -> Iterator[tuple[int, list[int]]]:
    """(new words, CRC-32 of each run of one to three words) for each block of a text."""
    text = text.translate(TABLE)
    start, carried = 0, []
    while start < len(text):
        stop = text.find(b" ", start + block)
        stop = len(text) if stop < 0 else stop
        new = text[start:stop].split()
        words, start = carried + new, stop
        # runs that begin with the last two words may go on in the next block
        begin = len(words) if stop == len(text) else max(0, len(words) - 2)
        carried, after = words[begin:], [b" " + w for w in words[1:]]
        one = list(map(crc32, words[:begin]))
        two = list(map(crc32, after, one))
        yield len(new), one + two + list(map(crc32, after[1:], two))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = Counter()
    for batch in small_batches(batches, 0):
        for text in batch.column(0):
            for _, codes in features(text.as_py() or b""):
                total.update([c % BUCKETS for c in codes])
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())],
                                     names=["bucket", "n"])


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    rows = (texts.select(F.col(text).cast("binary")).mapInArrow(_count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of target and source share of each bucket, one feature added to each, in thousandths."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weights(docs: DataFrame, gain: np.ndarray, key: str, text: str) -> DataFrame:
    """key, n_words, n_features and weight of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, value in enumerate(batch.column(1)):
                for words, codes in features(value.as_py() or b""):
                    rows[:, i] += words, len(codes), shared.value[np.array(codes, np.int64) % BUCKETS].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)],
                                             names=["key", "n_words", "n_features", "weight"])

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary"))
            .mapInArrow(run, "key long, n_words long, n_features long, weight long"))


def gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of the SHA-256 of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, *, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """A row per document: key, n_features, weight, score and rank, null for documents that are not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` percent are drawn,
    by descending score and ascending key.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    scored = weights(docs, gain, key, text).withColumn("score", F.col("weight") + gumbel(F.col("key"), seed))
    scored = stored(scored, "importance")
    able = F.col("n_words") >= least_words
    wanted = scored.where(able).count() * percent // 100
    ranked = with_positions(scored.where(able), [F.desc("score"), F.asc_nulls_last("key")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return (ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
            .select(F.col("key").alias(key), "n_features", "weight", "score", "rank"))
