"""Token ids in a bit-packed block store.

Every id takes the fewest bits that hold the vocabulary.  A block is one row of
a Parquet table: the ids of some whole documents as one packed string, with the
document keys, their sizes and the place of the first id.  Because the width is
fixed, id ``i`` of a block starts at bit ``i * width``, so any range of ids can
be read without the rest, and whole blocks unpack with array operations.  Spark
writes and commits the table, so it can lie on any file system Spark knows and
lost tasks are simply run again.

Null texts count as empty and still have their end id; rows with equal or null
keys are all kept, in a fixed order; an empty table gives an empty store; other
columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.llm.encoding import library_encoder, load_tokenizer, small_batches

BLOCK_IDS = 1 << 18
BLOCK_SCHEMA = ("part int, block int, width int, first long, keys array<long>, sizes array<long>, ids binary")


def pack(ids: np.ndarray, width: int) -> bytes:
    """The ids as consecutive ``width``-bit numbers, lowest bit first."""
    rows = -(-len(ids) // 64)
    lanes = np.zeros(rows * 64, np.uint64)
    lanes[:len(ids)] = ids
    lanes = lanes.reshape(rows, 64)
    words = np.zeros((rows, width), "<u8")
    for i in range(64):
        word, bit = divmod(i * width, 64)
        words[:, word] |= lanes[:, i] << np.uint64(bit)
        if bit + width > 64:
            words[:, word + 1] |= lanes[:, i] >> np.uint64(64 - bit)
    return words.tobytes()[:-(-len(ids) * width // 8)]


def unpack(data: bytes, width: int, count: int, start: int = 0) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a packed string."""
    skip = start // 64 * 64
    rows = -(-(start + count - skip) // 64)
    part = data[skip * width // 8:(skip + rows * 64) * width // 8]
    words = np.frombuffer(part.ljust(rows * width * 8, b"\0"), "<u8").reshape(rows, width)
    lanes, low = np.empty((rows, 64), np.uint32), np.uint64((1 << width) - 1)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        lane = words[:, word] >> np.uint64(bit)
        if bit + width > 64:
            lane = lane | words[:, word + 1] << np.uint64(64 - bit)
        lanes[:, i] = lane & low
    return lanes.reshape(-1)[start - skip:start - skip + count]


def _packer(path: str, end_id: int | None, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(path), TaskContext.get().partitionId()
        first = block = 0
        for batch in small_batches(batches, 1):
            keys, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            ids, sizes = encoder.encode(texts)
            if end_id is not None:
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            ends = np.cumsum(sizes)
            cut = 0
            while cut < len(keys):
                begin = int(ends[cut - 1]) if cut else 0
                stop = max(cut + 1, int(np.searchsorted(ends, begin + BLOCK_IDS, "right")))
                own = ids[begin:int(ends[stop - 1])]
                yield pa.RecordBatch.from_pylist(
                    [{"part": part, "block": block, "width": width, "first": first, "keys": keys[cut:stop],
                      "sizes": sizes[cut:stop].tolist(), "ids": pack(own, width)}], schema=_ARROW)
                first, block, cut = first + len(own), block + 1, stop
    return run


_ARROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("width", pa.int32()), ("first", pa.int64()),
                    ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())])


def write_ids(docs: DataFrame, path: str, tokenizer: str, *, key: str = "doc_id", text: str = "text",
              end_id: int | None = None) -> None:
    """Encode every document and store the ids at ``path`` in ascending order of ``key``.

    ``tokenizer`` is a vocabulary file that every executor can open.  ``end_id``
    is appended to each document.
    """
    top = max(load_tokenizer(tokenizer).get_vocab_size() - 1, end_id or 0)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    (rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
     .mapInArrow(_packer(tokenizer, end_id, top.bit_length()), BLOCK_SCHEMA)
     .write.parquet(path))


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sizes = np.array(row["sizes"], np.int64)
            ends = np.cumsum(sizes)
            ids = unpack(row["ids"], row["width"], int(ends[-1])).astype("<u4").tobytes()
            starts = ends - sizes
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["keys"], pa.int64()), pa.array(row["before"] + row["first"] + starts),
                 pa.array(sizes), pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                names=["key", "start", "n_tokens", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _reader(batches):
        crc = pa.array([zlib.crc32(x) for x in batch.column(3).to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], crc], names=["key", "start", "n_tokens", "ids_crc32"])


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with the number of ids in all parts before theirs."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    # one row for each written part
    parts = {r.part: r.n for r in blocks.groupBy("part").agg(F.sum(size).alias("n")).collect()}
    total, before = 0, []
    for part in sorted(parts):
        before.append((part, total))
        total += parts[part]
    offsets = spark.createDataFrame(before, "part int, before long")
    return blocks.join(F.broadcast(offsets), "part")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """A row per document: key, start (ids before it in the store), n_tokens, ids (32-bit little-endian)."""
    return _placed(spark, path).mapInArrow(_reader, "key long, start long, n_tokens long, ids binary")


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_ids``, with the CRC-32 of the ids in place of the ids."""
    return _placed(spark, path).mapInArrow(_digests, "key long, start long, n_tokens long, ids_crc32 long")
