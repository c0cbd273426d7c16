"""BPE encoding through a lexicon of frequent words, and decoding.

The words of all documents are counted; the most frequent ones are encoded once
and compiled into a minimal acyclic automaton over their bytes.  Words share
prefixes and suffixes there, and the numbers along a path add up to the word's
number, which leads to its ids.  Workers map the automaton's file into memory and
look up the distinct words of a batch together, byte by byte.  Words outside the
lexicon are merged by the vocabulary's rules, so the lexicon's size affects speed
only, never ids.

Null texts count as empty and have no ids; equal or null keys stay separate rows;
an empty table gives an empty lexicon and result; other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import json
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.components import stored
from quadrant.llm.encoding import WordEncoder, small_batches, text_batches
from quadrant.llm.hashing import hash_slices
from quadrant.llm.merges import byte_characters, merges_of
from quadrant.llm.words import code_points, piece_starts

LEXICON_WORDS = 50_000
COUNT_CHARS = 1 << 22


def build_automaton(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal acyclic automaton of sorted, distinct, non-empty words.

    Edges are sorted by ``256 * state + byte``; ``skip`` is the number of words
    that sort before those reached through an edge, within its state.
    """
    known: dict[tuple, int] = {}  # finished states by what they accept
    states: list[tuple] = []
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]  # open states along the last word

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if key not in known:
                known[key] = len(states)
                states.append(key)
            path[-1][1].append((word[len(path) - 1], known[key]))

    last = b""
    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(common, last)
        path.extend((False, []) for _ in word[common:])
        path[-1] = (True, path[-1][1])
        last = word
    close(0, last)
    states.append((path[0][0], tuple(path[0][1])))
    count = np.zeros(len(states), np.int64)
    keys, targets, skips = [], [], []
    for number, (final, edges) in enumerate(states):
        below = int(final)
        for byte, target in edges:
            keys.append(number * 256 + byte)
            targets.append(target)
            skips.append(below)
            below += int(count[target])
        count[number] = below
    return {"keys": np.array(keys, np.int64), "targets": np.array(targets, np.int64), "skips": np.array(skips, np.int64),
            "final": np.array([s[0] for s in states], np.int64)}


class Lexicon:
    """Words and their ids in one block of 64-bit numbers, mapped from a file."""

    PARTS = ("keys", "targets", "skips", "final", "first", "ids")

    def __init__(self, data: bytes) -> None:
        self.file = tempfile.TemporaryFile()
        self.file.write(data)
        self.file.flush()
        whole = np.memmap(self.file, np.int64, "r")
        sizes = whole[:len(self.PARTS)]
        ends = len(self.PARTS) + np.cumsum(sizes)
        self.keys, self.targets, self.skips, self.final, self.first, self.ids = (
            whole[e - n:e] for e, n in zip(ends.tolist(), sizes.tolist()))

    @classmethod
    def compile(cls, words: list[bytes], vocabulary: str) -> bytes:
        words = sorted(set(words))
        flat, size = merges_of(vocabulary).encode(words)
        parts = build_automaton(words) | {"first": np.concatenate([[0], np.cumsum(size)]), "ids": flat}
        arrays = [parts[name].astype(np.int64) for name in cls.PARTS]
        return b"".join(x.tobytes() for x in [np.array([len(a) for a in arrays], np.int64), *arrays])

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for words that the lexicon lacks."""
        sizes = np.array([len(w) for w in words], np.int64)
        starts, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(words), np.uint8)
        found = np.full(len(words), -1, np.int64)
        if not len(self.keys):
            return found
        live = np.arange(len(words))
        state, number = np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        for place in range(int(sizes.max(initial=0)) + 1):
            ended = sizes[live] == place
            hit = ended & (self.final[state] == 1)
            found[live[hit]] = number[hit]
            live, state, number = live[~ended], state[~ended], number[~ended]
            if not len(live):
                break
            key = state * 256 + data[starts[live] + place]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            ok = self.keys[edge] == key
            live, edge = live[ok], edge[ok]
            state, number = self.targets[edge], number[ok] + self.skips[edge]
        return found


def _specials(vocabulary: str) -> dict[str, int]:
    with open(vocabulary, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


def lexicon_encoder(lexicon: Lexicon, vocabulary: str) -> WordEncoder:
    merges = merges_of(vocabulary)

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [w.encode() for w in words]
        number = lexicon.find(raw)
        unseen = np.flatnonzero(number < 0)
        flat, size = merges.encode([raw[i] for i in unseen])
        every = np.concatenate([np.asarray(lexicon.ids), flat.astype(np.int64)])
        sizes, first = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        seen = np.flatnonzero(number >= 0)
        first[seen] = lexicon.first[number[seen]]
        sizes[seen] = lexicon.first[number[seen] + 1] - first[seen]
        first[unseen], sizes[unseen] = len(lexicon.ids) + np.cumsum(size) - size, size
        before = np.cumsum(sizes) - sizes
        return every[np.repeat(first - before, sizes) + np.arange(int(sizes.sum()))], sizes

    return WordEncoder(encode_words, specials=_specials(vocabulary))


class Decoder:
    """Bytes of token ids."""

    def __init__(self, vocabulary: str) -> None:
        with open(vocabulary, encoding="utf-8") as file:
            vocab = json.load(file)["model"]["vocab"]
        byte = {c: b for b, c in enumerate(byte_characters())}
        tokens = {i: bytes(byte[c] for c in token) for token, i in vocab.items()}
        tokens |= {i: token.encode() for token, i in _specials(vocabulary).items()}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.size = np.array([len(t) for t in ordered], np.int64)
        self.first, self.data = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(ordered), np.uint8)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each document, with replacement marks for broken sequences."""
        if not len(sizes):
            return []
        size = self.size[ids]
        before = np.cumsum(size) - size
        data = self.data[np.repeat(self.first[ids] - before, size) + np.arange(int(size.sum()))].tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum(sizes)].tolist()
        return [data[a:b].decode("utf-8", "replace").encode() for a, b in zip([0, *ends], ends)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t for t in batch.column(0).to_pylist() if t]
        for a, b in text_batches(texts, COUNT_CHARS):
            text, lengths = "".join(texts[a:b]), np.array([len(t) for t in texts[a:b]])
            cp = code_points(text)
            starts = piece_starts(cp, np.cumsum(lengths) - lengths, True)
            stops = np.append(starts[1:], len(cp))
            _, first, counts = np.unique(hash_slices(cp, starts, stops), return_index=True, return_counts=True)
            words = [text[i:j] for i, j in zip(starts[first].tolist(), stops[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts)], names=["word", "n"])


def frequent_words(texts: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of a one-column frame, counted over all rows: at most ``limit``.

    A histogram of the counts gives the least count at which the words still fit; only
    those are collected.  Words that tie across the limit are all left out.
    """
    counts = stored(texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # frequencies beyond 20 bits share one entry in eight of their size, so the histogram stays small
    size = F.when(F.col("n") < 1 << 20, F.col("n")).otherwise(F.lit(1 << 20) + F.floor(F.log2("n") * 8).cast("long"))
    histogram = counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("size")).collect()
    total, least = 0, None
    for row in histogram:
        total += row.words
        if total > limit:
            break
        least = row.size
    if least is None:
        return []
    return [r.word for r in counts.where(size >= least).orderBy(F.desc("n"), "word").collect()]


@functools.lru_cache(maxsize=1)
def _codec(data: bytes, vocabulary: str) -> tuple[WordEncoder, Decoder]:
    return lexicon_encoder(Lexicon(data), vocabulary), Decoder(vocabulary)


def encode(docs: DataFrame, vocabulary: str, *, key: str = "doc_id", text: str = "text",
           lexicon_words: int = LEXICON_WORDS, digests: bool = False) -> DataFrame:
    """A row per document: key, n_tokens, ids (32-bit little-endian) and decoded, the text they stand for.

    With ``digests``, SHA-256 hex strings replace the last two columns.
    """
    spark = docs.sparkSession
    words = frequent_words(docs.select(text), lexicon_words)
    data = spark.sparkContext.broadcast(Lexicon.compile([w.encode() for w in words], vocabulary))
    names = ("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded")
    kinds = (pa.string(), pa.string()) if digests else (pa.binary(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _codec(data.value, vocabulary)
        for batch in small_batches(batches, 1):
            keys, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in text_batches(texts):
                ids, sizes = encoder.encode(texts[a:b])
                decoded, raw, ends = decoder.decode(ids, sizes), ids.astype("<u4").tobytes(), np.cumsum(sizes)
                rows = [raw[4 * i:4 * j] for i, j in zip((ends - sizes).tolist(), ends.tolist())]
                if digests:
                    rows, decoded = ([hashlib.sha256(x).hexdigest() for x in xs] for xs in (rows, decoded))
                else:
                    decoded = [x.decode() for x in decoded]
                yield pa.RecordBatch.from_arrays(
                    [keys[a:b], pa.array(sizes), pa.array(rows, kinds[0]), pa.array(decoded, kinds[1])],
                    names=["key", "n_tokens", *names])

    return (docs.select(F.col(key).cast("long").alias("key"), text)
            .mapInArrow(run, f"key long, n_tokens long, {names[0]} {'string' if digests else 'binary'}, {names[1]} string")
            .withColumnRenamed("key", key))
