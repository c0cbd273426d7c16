"""Packing documents into as few token sequences as possible.

Documents are encoded and cut into pieces of at most ``size`` tokens.  Each task
packs its pieces best-fit, longest first.  Nearly full bins are final.  The other
bins become items themselves: they move on to fewer tasks, where best-fit joins
them, level by level, until little is left or a level no longer helps.  Only piece
sizes are moved, and a task holds a bounded number of items at a time.

Null texts count as empty (just the end id); equal or null keys are kept as
separate rows; an empty table gives no sequences; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.encoding import library_encoder, small_batches
from quadrant.session import shared_dir

SIZE = 2048
GROUP = 200_000  # items that one best-fit pass holds
FAN_IN = 8  # tasks of one level whose open bins meet in a task of the next
MEMBER = "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint>"
BIN = f"used long, pieces array<{MEMBER}>"
_PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64())])
_BINS = pa.schema([("used", pa.int64()), ("pieces", pa.list_(_PIECE))])


def best_fit(lengths: np.ndarray, size: int = SIZE) -> list[list[int]]:
    """Bins of item numbers: longest item first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit r: a bin with room for exactly r tokens exists
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = open_rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = size, len(bins)
            bins.append([item])
        by_room[room - length].append(at)
        open_rooms |= 1 << room - length
    return bins


def _piece_rows(tokenizer: str, end_id: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        for batch in small_batches(batches, 1):
            ids, sizes = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4"), sizes + 1
            data, ends = ids.tobytes(), np.cumsum(sizes)
            rows = [(doc, k, k * size, min(size, n - k * size), end - n + k * size)
                    for doc, n, end in zip(batch.column(0).to_pylist(), sizes.tolist(), ends.tolist())
                    for k in range(-(-n // size))]
            docs, pieces, starts, lengths, at = zip(*rows) if rows else ([],) * 5
            crcs = [zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(at, lengths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(crcs, pa.int64())], names=[f.name for f in _PIECE])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, *, end_id: int = 0, size: int = SIZE) -> DataFrame:
    """A row per piece: doc_id, piece, start, length, ids_crc32 (of 32-bit little-endian ids)."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _piece_rows(tokenizer, end_id, size), MEMBER[7:-1].replace(":", " "))


def _packer(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            used, pieces = table["used"].to_numpy(), table["pieces"].combine_chunks()
            bins = best_fit(used, size)
            order = np.array([i for b in bins for i in b])
            moved = pieces.take(pa.array(order))
            # items joined to a bin: their piece lists stand one after the other
            items = np.concatenate([[0], np.cumsum([len(b) for b in bins])])
            offsets = moved.offsets.to_numpy()[items] - moved.offsets[0].as_py()
            total = np.add.reduceat(used[order], items[:-1])
            joined = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), moved.flatten())
            yield from pa.Table.from_arrays([pa.array(total), joined], schema=_BINS).to_batches(4096)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= GROUP:
                yield from packed()
                held = []
        if held:
            yield from packed()
    return run


def pack_pieces(pieces: DataFrame, *, size: int = SIZE, full: float = 0.995) -> DataFrame:
    """Place every piece: its columns, sequence_id and offset.

    A bin filled to ``full`` is final at once.  Levels go on while more than one
    task holds open bins and the last level still saved at least 1 % of them.
    """
    spark = pieces.sparkSession
    root = shared_dir(spark, "packing")
    # stored first: encoding and packing in one stage would take two Python workers for each core
    pieces.write.parquet(f"{root}/pieces")
    pieces = spark.read.schema(pieces.schema).parquet(f"{root}/pieces")
    bins = pieces.select(F.col("length").alias("used"), F.array(F.struct(*[f.name for f in _PIECE])).alias("pieces"))
    tasks, before, level = spark.sparkContext.defaultParallelism, None, 0
    final = []
    while True:
        path = f"{root}/{level}"
        bins.mapInArrow(_packer(size), BIN).withColumn("open", F.col("used") < int(full * size)) \
            .write.partitionBy("open").parquet(path)
        done = spark.read.schema(f"{BIN}, open boolean").parquet(path)
        final.append(done.where("NOT open"))
        rest = done.where("open")
        left = rest.count()
        if tasks == 1 or left == 0 or before is not None and left > 0.99 * before:
            final.append(rest)
            break
        tasks, before, level = max(1, -(-tasks // FAN_IN), -(-left // GROUP)), left, level + 1
        bins = rest.drop("open").repartition(tasks, F.xxhash64("pieces"))
    every = final[0]
    for part in final[1:]:
        every = every.unionByName(part)
    numbered = every.withColumn("sequence_id", F.monotonically_increasing_id())
    placed = numbered.select("sequence_id", F.posexplode("pieces").alias("at", "p"),
                             F.transform("pieces", lambda p: p["length"]).alias("lengths"))
    offset = F.aggregate(F.slice("lengths", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda a, b: a + b)
    return placed.select("p.*", "sequence_id", offset.alias("offset"))
