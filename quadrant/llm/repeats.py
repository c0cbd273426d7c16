"""Removing long passages that occur more than once in a corpus.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts anywhere
else.  Comparing all strings would take every suffix of the corpus, so each string is
first assigned to an anchor: of the ``GRAM``-byte pieces inside it, the leftmost with
the least hash.  Equal strings have equal anchors at the same distance.  Only anchors
that occur twice matter.  The stretch of text whose strings share one anchor
occurrence is a segment.  Equal segments repeat as a whole.  Different segments of an
anchor are cut into blocks, aligned to the anchor, and a suffix order over the blocks
brings those with a long common part together; their strings are then compared exactly.

Text is judged as UTF-8.  Null and short texts lose nothing.  Rows with equal key and
text lose the same; they count as copies of each other.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrant.llm.components import stored
from quadrant.llm.encoding import small_batches, text_batches
from quadrant.llm.hashing import mix
from quadrant.llm.suffixes import suffix_order

LENGTH, GRAM, BLOCK = 200, 100, 20
FULL_BLOCKS = LENGTH // BLOCK - 1  # whole blocks inside any string, however it is aligned
ORDER_SYMBOLS = 200_000  # blocks that one suffix order is built over; an anchor is never split

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Hashes:
    """Hashes of any slices of a byte string, from sums over its prefixes."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        powers = np.full(n + 1, _BASE, np.uint64)
        inverse = np.full(n + 1, _INVERSE, np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers, dtype=np.uint64)[:n], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.inverse[starts] + (stops - starts).astype(np.uint64))


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    n = len(values)
    padded = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text number, anchor hash, segment hash, first and last string start, anchor place) of every segment.

    Places count from the start of the text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none.astype(np.uint64), none, none, none
    hashes = Hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    # equal hashes: the place in the low bits makes the leftmost least
    anchors = (_least_in_window(grams >> np.uint64(28) << np.uint64(28) | at.astype(np.uint64), LENGTH - GRAM + 1)
               & np.uint64((1 << 28) - 1)).astype(np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(anchors)]
    inside = np.arange(len(anchors)) + LENGTH <= ends[owner]
    new = np.flatnonzero(inside & np.concatenate([[True], (anchors[1:] != anchors[:-1]) | ~inside[:-1] | (owner[1:] != owner[:-1])]))
    stop = np.flatnonzero(inside & np.concatenate([(anchors[1:] != anchors[:-1]) | ~inside[1:] | (owner[1:] != owner[:-1]), [True]]))
    text, place = owner[new], anchors[new]
    start = (ends - sizes)[text]
    whole = hashes.of(new, stop + LENGTH) ^ mix(place - new)
    return text, grams[place], whole, new - start, stop - start, place - start


def _finder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        texts = [(t or "").encode("utf-8", "replace") for t in batch.column(1).to_pylist()]
        for a, b in text_batches(texts):
            text, anchor, whole, low, high, place = segments(texts[a:b])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[a:b].take(pa.array(text)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)),
                 pa.array(low << 16 | high - low << 8 | place - low)], names=["carrier", "anchor", "whole", "at"])


def _cutter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in small_batches(batches, 0):
        for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            raw = text.encode("utf-8", "replace")
            lows = [w["at"] >> 16 for w in wanted]
            highs = [low + (w["at"] >> 8 & 255) for low, w in zip(lows, wanted)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w["anchor"] for w in wanted], pa.int64()), pa.array([w["whole"] for w in wanted], pa.int64()),
                 pa.array([w["at"] & 255 for w in wanted], pa.int32()),
                 pa.array([raw[a:b + LENGTH] for a, b in zip(lows, highs)], pa.binary())], names=["anchor", "whole", "place", "bytes"])


def repeated_starts(parts: list[bytes], places: np.ndarray) -> list[np.ndarray]:
    """For each segment, the places where a string starts that another segment holds too.

    ``places`` are the anchors' places in the segments, to which blocks are aligned.
    """
    sizes = np.array([len(p) for p in parts])
    data, starts = np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes
    hashes = Hashes(data)
    skip = places % BLOCK
    n_blocks = (sizes - skip) // BLOCK
    before = np.cumsum(n_blocks) - n_blocks
    owner = np.repeat(np.arange(len(parts)), n_blocks)
    at = (starts + skip)[owner] + (np.arange(len(owner)) - before[owner]) * BLOCK
    _, symbols, counts = np.unique(hashes.of(at, at + BLOCK), return_inverse=True, return_counts=True)
    # blocks that occur once end every match, and so do segments; runs that are too short can't hold one
    common = np.concatenate([[False], counts[symbols] > 1, [False]])
    edge = np.concatenate([[True], owner[1:] != owner[:-1], [True]])
    opens = np.flatnonzero(common[1:] & (edge | ~common[:-1]))
    closes = np.flatnonzero(common[:-1] & (edge | ~common[1:]))
    long = closes - opens >= FULL_BLOCKS
    opens, closes = opens[long], closes[long]
    lengths = closes - opens
    if not len(opens):
        return [np.zeros(0, np.int64)] * len(parts)
    # each run is followed by a mark of its own
    block = np.concatenate([np.append(np.arange(a, b), -1) for a, b in zip(opens, closes)])
    marks = block < 0
    sequence = symbols[block]
    sequence[marks] = len(counts) + np.arange(marks.sum())
    order = suffix_order(sequence)
    padded = np.concatenate([sequence, -1 - np.arange(FULL_BLOCKS)])
    same = np.ones(len(order) - 1, bool)
    for k in range(FULL_BLOCKS):
        same &= padded[order[1:] + k] == padded[order[:-1] + k]
    near = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    shared = block[np.sort(order[near])]
    # strings that start up to a block before a shared place hold its blocks; compare them as a whole
    string = (at[shared][:, None] - np.arange(BLOCK)).ravel()
    part = np.repeat(owner[shared], BLOCK)
    fits = (string >= starts[part]) & (string + LENGTH <= starts[part] + sizes[part])
    string, part = string[fits], part[fits]
    _, kind, counts = np.unique(hashes.of(string, string + LENGTH), return_inverse=True, return_counts=True)
    string, part = string[counts[kind] > 1], part[counts[kind] > 1]
    cut = np.searchsorted(part, np.arange(len(parts) + 1))
    return [np.sort(string[a:b]) - s for a, b, s in zip(cut.tolist(), cut[1:].tolist(), starts.tolist())]


def _comparer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated string starts of each segment; all segments of an anchor arrive together."""
    held: list[tuple] = []

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        out = []
        for (anchor, whole, _, _), starts in zip(rows, repeated_starts([r[3] for r in rows], np.array([r[2] for r in rows]))):
            if len(starts):
                cuts = np.flatnonzero(np.diff(starts) > 1)
                lows, highs = starts[np.concatenate([[0], cuts + 1])], starts[np.concatenate([cuts, [len(starts) - 1]])]
                out.append((anchor, whole, [{"low": a, "high": b} for a, b in zip(lows.tolist(), highs.tolist())]))
        anchors, wholes, runs = zip(*out) if out else ([],) * 3
        return pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array(wholes, pa.int64()), pa.array(runs, _RUNS)],
                                          names=["anchor", "whole", "runs"])

    symbols = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if symbols >= ORDER_SYMBOLS and row[0] != held[-1][0]:
                yield compared(held)
                held, symbols = [], 0
            held.append(row)
            symbols += len(row[3]) // BLOCK
    if held:
        yield compared(held)


_RUNS = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))


def _remover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        rows = []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            raw, kept, end, spans, removed = (text or "").encode("utf-8", "replace"), [], 0, 0, 0
            for a, b in sorted((r["low"], r["high"] + LENGTH) for r in runs or ()):
                if a > end or not spans:
                    kept.append(raw[end:a])
                    spans += 1
                    removed += b - a
                elif b > end:
                    removed += b - end
                end = max(end, b)
            rest = b"".join([*kept, raw[end:]])
            rows.append((len(raw), removed, spans, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")))
        n, removed, spans, digest, rest = zip(*rows) if rows else ([],) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(digest, pa.string()), pa.array(rest, pa.string())],
            names=["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def repeated_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """carrier (a hash of key and text) and the runs (low, high) of its repeated string starts."""
    rows = docs.select(F.xxhash64(key, text).alias("carrier"), F.col(text).alias("text")).where(F.octet_length("text") >= LENGTH)
    found = rows.select("carrier", "text").mapInArrow(_finder, "carrier long, anchor long, whole long, at long")
    equal, of_anchor = Window.partitionBy("anchor", "whole"), Window.partitionBy("anchor")
    found = stored(found.repartition("anchor")
                   .withColumn("copies", F.count(F.lit(1)).over(equal))
                   .withColumn("all", F.count(F.lit(1)).over(of_anchor)).where("all > 1"), "segments")
    different = found.where("copies < all").groupBy("anchor", "whole").agg(F.min(F.struct("carrier", "at")).alias("one"))
    wanted = stored(different.groupBy("one.carrier").agg(F.collect_list(F.struct("anchor", "whole", "one.at")).alias("wanted")), "wanted")
    # the lists of a long text have no bound, so they are never broadcast
    parts = rows.join(wanted.hint("merge"), "carrier").dropDuplicates(["carrier"]).select("text", "wanted") \
        .mapInArrow(_cutter, "anchor long, whole long, place int, bytes binary")
    runs = stored(parts.repartition("anchor").sortWithinPartitions("anchor", "whole")
                  .mapInArrow(_comparer, "anchor long, whole long, runs array<struct<low:int,high:int>>"), "runs")
    low = F.shiftright("at", 16).cast("int")
    whole = found.where("copies > 1").select("carrier", F.struct(
        low.alias("low"), (low + F.shiftright("at", 8).bitwiseAND(F.lit(255)).cast("int")).alias("high")).alias("run"))
    part = found.where("copies = 1").join(runs, ["anchor", "whole"]).select("carrier", low.alias("from"), F.explode("runs").alias("r")) \
        .select("carrier", F.struct((F.col("from") + F.col("r.low")).alias("low"), (F.col("from") + F.col("r.high")).alias("high")).alias("run"))
    return stored(whole.union(part).groupBy("carrier").agg(F.collect_set("run").alias("runs")), "repeated")


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document: key, n_bytes, n_removed, n_spans, kept_sha256 and kept_text.

    ``kept_text`` leaves out the remains of characters that a removed span cuts through.
    """
    runs = repeated_runs(docs, key=key, text=text)
    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("carrier"))
            .join(runs.hint("merge"), "carrier", "left").select("key", "text", "runs")
            .mapInArrow(_remover, "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
            .withColumnRenamed("key", key))


def cut_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with all their columns and the repeated passages cut from ``text``; emptied ones stay, empty."""
    runs = repeated_runs(docs, key=key, text=text)
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            table = pa.Table.from_batches([batch])
            rows = pa.record_batch([pa.nulls(batch.num_rows), batch.column(text), batch.column("_runs")], names=["key", text, "runs"])
            cut = pa.Table.from_batches(_remover([rows])).combine_chunks().to_batches()[0]
            changed = pa.compute.is_valid(batch.column("_runs"))
            new = pa.compute.if_else(changed, cut.column("kept_text"), batch.column(text))
            at = table.schema.get_field_index(text)
            yield from table.set_column(at, text, new).select(schema.names).to_batches()

    return (docs.withColumn("_carrier", F.xxhash64(key, text))
            .join(runs.select(F.col("carrier").alias("_carrier"), F.col("runs").alias("_runs")).hint("merge"), "_carrier", "left")
            .drop("_carrier").mapInArrow(run, schema))
