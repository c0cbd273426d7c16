"""Documents linked by the Jaccard similarity of their word n-grams: a join on rare prefixes.

A document is the set of its n-grams.  Documents with equal sets form one node.  All sets
are put in one order, rarest n-grams first.  Two sets at the threshold then share an
n-gram among the first few of both (the prefix), so only prefixes are joined.  A pair
that meets there goes on if it can still be at the threshold

* by its lengths,
* by the places at which it meets, which bound what the sets share before and after, and
* by its suffixes: both sets are cut at the same 1,023 pivots, and every piece whose size is
  odd on one side only holds an n-gram that the other set lacks.

Each pair left is verified once, on the full sets.

Rarity comes from a table of fixed size that counts n-grams by hash.  N-grams that share
an entry look more frequent than they are; the order stays the same for all sets, which
is all that the result depends on.

Large groups are not expanded into pairs.  The nodes at a prefix n-gram are first joined
with one pivot each; nodes that links connect need no further comparison.  Only nodes of
different components are then joined with each other.

Null texts and texts without words have an empty set and are linked with nothing.
Repeated rows and repeated keys are separate rows of the result; a null key does not
name a component unless all of its rows have none.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.llm.components import merge_components, stored, stored_for_now
from quadrant.llm.encoding import small_batches, text_batches
from quadrant.llm.hashing import mix
from quadrant.llm.near_duplicates import shingle_sets

COUNT_BITS = 20  # the table of frequencies has 2 ** COUNT_BITS entries
PIECES = 1024
COARSE = 256  # pieces told apart before the full comparison of pieces
PIVOT_ROUNDS = 3
BROADCAST_ROWS = 2_000_000  # 8 bytes each


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, their n-gram hashes one set after the other, set sizes) of batches whose first column is text."""
    for batch in small_batches(batches, 0):
        texts = [t or "" for t in batch.column(0).to_pylist()]
        for a, b in text_batches(texts):
            yield batch.slice(a, b - a), *shingle_sets(texts[a:b], words)


def _set_numbers(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A number for each set, equal for equal sets; null for empty ones."""
    numbers, full = np.zeros(len(sizes), np.int64), sizes > 0
    if full.any():
        starts = (np.cumsum(sizes) - sizes)[full]
        numbers[full] = mix(np.add.reduceat(mix(flat), starts) + sizes[full].astype(np.uint64)).view(np.int64)
    return pa.array(numbers, mask=~full)


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(flat))


def _entry(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """In how many texts of a one-column frame the n-grams of each table entry occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for _, flat, _ in _sets(batches, words):
            np.add.at(total, _entry(flat), 1)
        seen = np.flatnonzero(total)
        for start in range(0, len(seen), 1 << 16):
            part = seen[start:start + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], names=["entry", "n"])

    rows = texts.mapInArrow(count, "entry int, n long").groupBy("entry").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << COUNT_BITS, np.int64)
    table[rows["entry"].to_numpy()] = rows["n"].to_numpy()
    return table


def prefixes(flat: np.ndarray, sizes: np.ndarray, table: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(the rarest n-grams of each set in order, how many): enough to meet every set at the threshold."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((flat, table[_entry(flat)], owner))
    length = np.where(sizes > 0, sizes + percent * sizes // -100 + 1, 0)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return flat[order[place < np.repeat(length, sizes)]], length


def _described(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """key, carrier, n, node, odd (one bit for each piece) and prefix of each document."""
    table = docs.sparkSession.sparkContext.broadcast(frequencies(docs.select("text"), words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, flat, sizes in _sets(batches, words):
            first, length = prefixes(flat, sizes, table.value, percent)
            piece = np.repeat(np.arange(len(sizes)) * PIECES, sizes) + (mix(flat) % np.uint64(PIECES)).astype(np.int64)
            odd = np.packbits(np.bincount(piece, minlength=len(sizes) * PIECES).astype(np.uint8) & 1).view("<i8")
            yield pa.RecordBatch.from_arrays(
                [rows.column(1), rows.column(2), pa.array(sizes), _set_numbers(flat, sizes),
                 _lists(odd, np.full(len(sizes), PIECES // 64)), _lists(first.view(np.int64), length)],
                names=["key", "carrier", "n", "node", "odd", "prefix"])

    return docs.select("text", "key", "carrier").mapInArrow(
        describe, "key long, carrier long, n long, node long, odd array<long>, prefix array<long>")


def _apart(percent: int, name: str, pieces: int) -> Column:
    """Suffix filter: whether pieces that are odd on one side only show that a pair is below the threshold."""
    apart = sum((F.bit_count(F.col(f"{name}_a")[i].bitwiseXOR(F.col(f"{name}_b")[i])) for i in range(pieces // 64)), F.lit(0))
    return (100 + percent) * apart > (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _possible(percent: int) -> Column:
    """Length, positional and coarse suffix filter of pairs that meet at the places at_a and at_b of their sets."""
    most = F.least("at_a", "at_b") + F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & ((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))) & ~_apart(percent, "coarse", COARSE))


def _first(percent: int) -> Column:
    """Whether a pair can be at the threshold if it shares no n-gram before the places at_a and at_b."""
    most = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return (100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))


def _early(percent: int) -> Column:
    """Whether a set can first meet one of its own size or larger at the place ``at``."""
    return (100 + percent) * (F.col("n") - F.col("at")) >= 2 * percent * F.col("n")


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, flat, sizes in _sets(batches, words):
            yield pa.RecordBatch.from_arrays([_set_numbers(flat, sizes), _lists(flat.view(np.int64), sizes)], names=["node", "grams"])
    return run


class _Verifier:
    """Compares pairs of nodes on their full sets, each pair once."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> None:
        self.docs, self.nodes, self.words, self.percent = docs, nodes, words, percent
        self.done: DataFrame | None = None

    def links(self, pairs: DataFrame) -> DataFrame:
        """The linked ones of ``pairs`` (a, b: nodes), which may repeat."""
        # a pair met at several n-grams, or from both sides, is one pair
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if self.done is not None:
            pairs = pairs.join(self.done, ["a", "b"], "left_anti")
        for end in "ab":
            pairs = pairs.join(self.nodes.select(F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("n", "odd")]), end)
        pairs = stored(pairs.where(~_apart(self.percent, "odd", PIECES)).select("a", "b", "n_a", "n_b"), "candidates")
        self.done = pairs.select("a", "b") if self.done is None else self.done.union(pairs.select("a", "b"))
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        carriers = stored(wanted.join(self.nodes.select("node", "carrier"), "node").select("carrier"), "carriers")
        if carriers.count() <= BROADCAST_ROWS:
            carriers = F.broadcast(carriers)
        full = (self.docs.join(carriers, "carrier", "left_semi").select("text")
                .mapInArrow(_full_sets(self.words), "node long, grams array<long>").dropDuplicates(["node"]))
        # full sets take more room than all else, so they go before the next turn
        with stored_for_now(full, "sets") as sets:
            a, b = (sets.select(F.col("node").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab")
            shared = F.size(F.array_intersect("grams_a", "grams_b"))
            return stored(pairs.join(a, "a").join(b, "b")
                          .where((100 + self.percent) * shared >= self.percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"), "links")


def similar_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """A row per document: key, n_shingles and component_id, the smallest key reachable through links.

    Two documents are linked when their sets of ``words``-word n-grams share at least
    ``percent`` percent of their union.
    """
    # the row whose text stands for a node is found again by a hash of key and text
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("carrier"))
    first = F.struct(F.col("key").isNull().alias("nameless"), "key")
    with stored_for_now(_described(docs, words, percent), "prefixes") as described:
        every = stored(described.select("key", "n", "node"), "rows")
        nodes = stored(described.where("node IS NOT NULL").groupBy("node")
                       .agg(F.min(first).alias("first"), F.min(F.struct("carrier", "n", "odd", "prefix")).alias("row"))
                       .select("node", "first", "row.*"), "nodes")
    verifier = _Verifier(docs, nodes, words, percent)
    folded = [F.array(*[F.col("odd")[i] for i in range(k, PIECES // 64, COARSE // 64)]) for k in range(COARSE // 64)]
    coarse = F.array(*[F.aggregate(f, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y)) for f in folded])
    # dealt once by n-gram: the aggregate and the join below read the same shuffle files, as both use all
    # columns and the filter that the last join needs is there for both
    grams = nodes.where("node IS NOT NULL").select("node", "n", F.posexplode("prefix").alias("at", "gram")).repartition("gram")
    common = (grams.groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.max(_early(percent)).alias("early"))
              .where("low < high AND early").select("gram"))
    # most n-grams occur in one prefix only: what describes their nodes is joined to the others alone
    members = stored(grams.join(common, "gram").join(nodes.select("node", coarse.alias("coarse")), "node"), "prefix-grams")
    labels = nodes.select("node", F.col("node").alias("label"))
    for turn in range(PIVOT_ROUNDS + 1):
        now = (members.join(labels.where("node != label"), "node", "left")
               .select("gram", F.struct("node", F.coalesce("label", "node").alias("label"), "at", "n", "coarse").alias("one")))
        # the first turn has one pivot for a whole group, mostly; later ones vary it by n-gram
        order = F.col("one.node") if turn == 0 else F.xxhash64("one.node", "gram", F.lit(turn))
        mixed = (now.groupBy("gram").agg(F.min("one.label").alias("low"), F.max("one.label").alias("high"), F.min_by("one", order).alias("b"))
                 .where("low < high"))
        if turn < PIVOT_ROUNDS:
            met = now.join(mixed.select("gram", "b"), "gram").select(F.col("one").alias("a"), "b")
        else:
            left = stored(now.join(mixed.select("gram"), "gram"), "open")
            met = left.select("gram", F.col("one").alias("a")).join(left.select("gram", F.col("one").alias("b")), "gram").where("a.node < b.node")
        met = met.where("a.label != b.label").select(*[F.col(f"{x}.{c}").alias(f"{c}_{x}") for x in "ab" for c in ("node", "at", "n", "coarse")])
        if turn == PIVOT_ROUNDS:
            # all pairs meet here, so each needs to pass at the first n-gram that both sets have only
            met = met.where(_first(percent))
        links = verifier.links(met.where(_possible(percent)).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
        ends = [labels.select(F.col("node").alias(x), F.col("label").alias(f"label_{x}")) for x in "ab"]
        labels = merge_components(labels, links.join(ends[0], "a").join(ends[1], "b")
                                  .select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    joined = nodes.select("node", "first").join(labels, "node")
    least = joined.groupBy("label").agg(F.min("first").alias("first"))
    found = stored(joined.drop("first").join(least, "label").select("node", F.col("first.key").alias("component_id")), "components")
    return (every.select("key", "n", "node").join(found, "node", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id")))

