"""Near-duplicate documents: MinHash bands, odd sketches and an exact check.

A document is the set of its word shingles.  Documents with equal sets form one
node.  96 MinHash samples per node give 24 bands of four; nodes at the similarity
threshold share a band except about three times in a million.  The samples are also
folded into an odd sketch: each toggles one of 256 bits.  The bits in which two
sketches differ tell how many samples differ, most precisely where sets are nearly
equal, which spares clearly different nodes the exact comparison of their full sets.
A second bitmap folds in the whole set.  It differs in at most as many bits as two sets
differ in shingles, so it rules out most pairs of short texts just under the threshold,
and never a link.

Large groups are not expanded into pairs.  The nodes of a bucket are first compared
with one pivot each; what a link joins needs no further comparison.  Only nodes of
one bucket that are still in different components after that are compared directly.

Null texts and texts without words have an empty set and are linked with nothing.
Repeated rows and repeated keys are separate rows of the result; a null key does not
name a component unless all of its rows have none.  An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.llm.components import merge_components, stored
from quadrant.llm.encoding import small_batches, text_batches
from quadrant.llm.hashing import hash_slices, mix

BANDS, ROWS, BITS = 24, 4, 256
SET_BITS = 1024
SAMPLES = BANDS * ROWS
MARGIN = 0.3  # about five standard deviations of a sketch's estimate at a similarity of 0.8
STAR_ROUNDS = 2
BROADCAST_NODES = 2_000_000  # 16 bytes each

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(9, 14)]] = True
_MULTIPLIERS = mix(np.arange(1000, 1000 + SAMPLES)) | np.uint64(1)


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted 64-bit shingle hashes of each text one after the other, set sizes)."""
    data = np.frombuffer(b"\n".join([*(t.encode("utf-8", "replace").lower() for t in texts), b""]), np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if len(edges) % 2:
        edges = np.append(edges, len(data))
    starts, stops = edges[::2], edges[1::2]
    hashes = hash_slices(data, starts, stops)
    sizes = np.array([len(t.encode("utf-8", "replace")) + 1 for t in texts])
    ends = np.searchsorted(starts, np.cumsum(sizes))
    begins = np.concatenate([[0], ends[:-1]])
    weights = mix(np.arange(words)) | np.uint64(1)
    windows = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        windows += hashes[i:len(hashes) - words + 1 + i] * weights[i]
    windows = mix(windows)
    sets = []
    for a, b in zip(begins.tolist(), ends.tolist()):
        if b - a >= words:
            own = np.sort(windows[a:b - words + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:  # too short for a shingle: the whole sequence is one
            sets.append(mix((hashes[a:b] * weights[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets), np.array([len(s) for s in sets])


def _nodes(flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each non-empty set, equal for equal sets."""
    return mix(np.add.reduceat(mix(flat ^ np.uint64(0x5BD1E995)), np.cumsum(sizes) - sizes) + sizes.astype(np.uint64))


def _parities(owner: np.ndarray, hashes: np.ndarray, n: int, width: int) -> np.ndarray:
    """For each of ``n`` owners a bitmap, as 64-bit numbers, in which each of its hashes toggles a bit."""
    places = owner * width + (hashes >> np.uint64(65 - width.bit_length())).astype(np.int64)
    odd = np.bincount(places, minlength=n * width) & 1
    return np.packbits(odd.astype(np.uint8)).view("<u8").reshape(-1, width // 64)


def _sketches(flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(band keys, odd sketches of the samples, odd sketches of all shingles) of non-empty sets."""
    starts = np.cumsum(sizes) - sizes
    samples = np.stack([np.minimum.reduceat(flat * m, starts) for m in _MULTIPLIERS], axis=1)
    samples = mix(samples ^ np.arange(SAMPLES, dtype=np.uint64))
    weights = mix(np.arange(ROWS)) | np.uint64(1)
    bands = (samples.reshape(-1, BANDS, ROWS) * weights).sum(axis=2)
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
    owner = np.arange(len(sizes))
    return (bands, _parities(np.repeat(owner, SAMPLES), samples.ravel(), len(sizes), BITS),
            _parities(np.repeat(owner, sizes), flat, len(sizes), SET_BITS))


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64).ravel()))


def _sketcher(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in text_batches(texts):
                flat, sizes = shingle_sets(texts[a:b], words)
                full = np.flatnonzero(sizes)
                node, bands = np.zeros(b - a, np.int64), np.zeros((b - a, BANDS), np.uint64)
                odd, whole = np.zeros((b - a, BITS // 64), np.uint64), np.zeros((b - a, SET_BITS // 64), np.uint64)
                if len(full):
                    node[full] = _nodes(flat, sizes[full]).view(np.int64)
                    bands[full], odd[full], whole[full] = _sketches(flat, sizes[full])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], batch.column(2)[a:b], pa.array(sizes), pa.array(node, mask=sizes == 0),
                     _lists(bands), _lists(odd), _lists(whole)], names=["key", "carrier", "n", "node", "bands", "odd", "whole"])
    return run


def _set_maker(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for a, b in text_batches(texts):
                flat, sizes = shingle_sets(texts[a:b], words)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                full = sizes > 0
                nodes = np.zeros(b - a, np.int64)
                nodes[full] = _nodes(flat, sizes[full]).view(np.int64) if full.any() else 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))],
                    names=["node", "shingles"])
    return run


def _may_link(percent: int) -> Column:
    """Whether sizes and odd sketches of a pair allow a similarity of the threshold."""
    least = percent / 100 - MARGIN
    differing = BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - least) / BITS))

    def bits(name: str, width: int) -> Column:
        return sum((F.bit_count(F.col(f"{name}_a")[i].bitwiseXOR(F.col(f"{name}_b")[i])) for i in range(width // 64)), F.lit(0))

    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (bits("odd", BITS) <= int(differing))
            & ((100 + percent) * bits("whole", SET_BITS) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))))


class _Linker:
    """Exact comparison of node pairs on their full shingle sets."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, key: str, text: str, words: int, percent: int) -> None:
        self.docs, self.nodes, self.key, self.text, self.words, self.percent = docs, nodes, key, text, words, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b: nodes) that are linked."""
        def side(end: str) -> DataFrame:
            return self.nodes.select(F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("n", "odd", "whole")])

        pairs = stored(pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(_may_link(self.percent))
                       .select("a", "b", "n_a", "n_b"), "pairs")
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        carriers = stored(wanted.join(self.nodes.select("node", "carrier"), "node").select("node", "carrier"), "carriers")
        small = carriers.count() <= BROADCAST_NODES
        one = carriers.select("carrier")
        texts = self.docs.select(F.col(self.text).alias("text"), F.xxhash64(self.key, self.text).alias("carrier"))
        sets = (texts.join(F.broadcast(one) if small else one, "carrier", "left_semi").select("text")
                .mapInArrow(_set_maker(self.words), "node long, shingles array<long>")
                .dropDuplicates(["node"]))
        sets = stored(sets, "sets")
        a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        shared = F.size(F.array_intersect("set_a", "set_b"))
        return stored(pairs.join(a, "a").join(b, "b")
                      .where(100 * shared >= self.percent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b"), "linked")


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """A row per document: key, n_shingles, component_id (smallest key reachable through links), kept.

    Two documents are linked when their sets of ``words``-word shingles share at least
    ``percent`` percent of their union.  A document of a component with the smallest key is kept.
    """
    found = _grouped(docs, key, text, words, percent)
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.col("first.key").alias("component_id"),
                        F.col("key").eqNullSafe(F.col("first.key")).alias("kept"))


def keep_one(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without all but one of each component, with all their columns.

    Rows equal in key and text count as one document.
    """
    found = _grouped(docs, key, text, words, percent)
    gone = stored(found.where("carrier != first.carrier").select("carrier").distinct(), "near-copies")
    gone = F.broadcast(gone) if gone.count() <= BROADCAST_NODES else gone
    return (docs.withColumn("_carrier", F.xxhash64(key, text))
            .join(gone.withColumnRenamed("carrier", "_carrier"), "_carrier", "left_anti").select(docs.columns))


def _grouped(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """key, carrier, n and ``first`` (smallest key of the component and a carrier of it) of each document."""
    # the row whose text stands for a node is found again by a hash of key and text
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("carrier"))
    schema = "key long, carrier long, n long, node long, bands array<long>, odd array<long>, whole array<long>"
    every = stored(rows.mapInArrow(_sketcher(words), schema), "sketches")
    full = every.where("node IS NOT NULL")
    same = F.struct("carrier", "n", "odd", "whole", "bands")
    nodes = stored(full.groupBy("node").agg(F.min(_first()).alias("first"), F.min(same).alias("row")).select("node", "first", "row.*"), "nodes")
    linker = _Linker(docs, nodes, key, text, words, percent)
    in_band = nodes.select("node", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = stored(in_band.join(shared, "band"), "bands")
    labels = stored(members.select("node", F.col("node").alias("label")).distinct(), "labels")
    for turn in range(STAR_ROUNDS):
        members = _unsettled(members, labels)
        if members.isEmpty():
            break
        # the first turn has one pivot for a whole group, mostly; later ones vary it by band
        order = F.col("node") if turn == 0 else F.xxhash64("node", "band", F.lit(turn))
        pivots = members.groupBy("band").agg(F.min(F.struct(order.alias("order"), "node", "label")).alias("pivot"))
        pairs = members.join(pivots, "band").where("label != pivot.label").select(F.col("node").alias("a"), F.col("pivot.node").alias("b"))
        labels = _joined(labels, linker.links(pairs))
    members = _unsettled(members, labels)
    if not members.isEmpty():
        labels = _joined(labels, linker.links(_open_pairs(members, nodes, percent)))
    components = nodes.select("node", "first").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = components.groupBy("label").agg(F.min("first").alias("first"))
    found = stored(components.drop("first").join(least, "label").select("node", "first"), "components")
    return (every.join(found, "node", "left")
            .select("key", "carrier", "n", F.coalesce("first", _first()).alias("first")))


def _first() -> Column:
    """Orders documents by key, nameless ones last."""
    return F.struct(F.col("key").isNull().alias("nameless"), F.col("key").alias("key"), F.col("carrier").alias("carrier"))


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    a, b = (labels.select(F.col("node").alias(x), F.col("label").alias(f"label_{x}")) for x in "ab")
    return merge_components(labels, links.join(a, "a").join(b, "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))


def _unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members with their labels, of those bands that hold more than one component."""
    now = members.select("node", "band").join(labels, "node")
    mixed = now.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("band")
    return stored(now.join(mixed, "band"), "unsettled")


def _open_pairs(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All pairs of a band in different components that sizes and sketches leave possible.

    A pair that shares several bands is made in the least of them only.
    """
    rows = members.join(nodes.select("node", "n", "odd", "whole", "bands"), "node")
    a, b = (rows.select("band", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "label", "n", "odd", "whole", "bands")]) for x in "ab")
    least = F.col("band") == F.array_min(F.array_intersect("bands_a", "bands_b"))
    return (a.join(b, "band")
            .where((F.col("node_a") < F.col("node_b")) & (F.col("label_a") != F.col("label_b")) & _may_link(percent) & least)
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
