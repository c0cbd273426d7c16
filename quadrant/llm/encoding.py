"""Token ids of many documents at once: every distinct word is encoded once and its ids reused."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from quadrant.llm.hashing import HashIndex, hash_slices
from quadrant.llm.merges import merges_of
from quadrant.llm.words import SPACE, classes, code_points, piece_starts

MAX_WORDS = 1_000_000  # words kept between batches; beyond that the table starts anew
BATCH_CHARS = 1 << 19
ARROW_ROWS = 1000


def text_batches(texts: Sequence[str], size: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` holding about ``size`` characters (one longer text stands alone)."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)


def small_batches(batches: Iterator[pa.RecordBatch], column: int | str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_CHARS`` bytes of text, so that a worker's memory stays bounded."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BATCH_CHARS, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Rows with whole texts are large: hand fewer of them to Python at a time than Spark does by default."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, str(min(ARROW_ROWS, int(spark.conf.get(name)))))


class WordEncoder:
    """Encodes documents word by word.

    ``encode_words`` maps a list of words to (flat ids, ids per word).
    ``specials`` are strings with ids of their own, matched before any splitting.
    ``whole`` encodes a whole document; it serves those that ``simple`` refuses.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], *, spaces: bool = True,
                 specials: dict[str, int] | None = None, prepare: Callable[[str], str] | None = None,
                 simple: Callable[[str], bool] | None = None, whole: Callable[[str], list[int]] | None = None) -> None:
        self.encode_words, self.spaces, self.prepare = encode_words, spaces, prepare
        self.simple, self.whole, self.specials = simple, whole, specials or {}
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        self._reset()

    def _reset(self) -> None:
        self.codes, self.known = HashIndex(MAX_WORDS + BATCH_CHARS), 0
        self.flat, self.first, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, ids per document) of the texts."""
        flats, sizes = [], []
        for a, b in text_batches(texts):
            flat, size = self._encode(texts[a:b])
            flats.append(flat)
            sizes.append(size)
        return (np.concatenate(flats), np.concatenate(sizes)) if flats else (np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def _encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        odd = {}
        for i, text in enumerate(texts):
            if self.special and self.special.search(text):
                parts = [p for p in self.special.split(text) if p]
                odd[i] = np.concatenate([np.array([self.specials[p]], np.uint32) if p in self.specials
                                         else self._encode([p])[0] for p in parts])
            elif self.simple and not self.simple(text):
                odd[i] = np.array(self.whole(text), np.uint32)
        plain = ["" if i in odd else t for i, t in enumerate(texts)] if odd else texts
        flat, size = self._encode_plain(plain)
        if not odd:
            return flat, size
        parts = np.split(flat, np.cumsum(size)[:-1])
        for i, ids in odd.items():
            parts[i] = ids
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)

    def _encode_plain(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.prepare:
            texts = [self.prepare(t) for t in texts]
        lengths = np.array([len(t) for t in texts], np.int64)
        text = "".join(texts)
        if not text:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        ends = np.cumsum(lengths)
        cp = code_points(text)
        starts = piece_starts(cp, (ends - lengths)[lengths > 0], self.spaces)
        stops = np.append(starts[1:], len(cp))
        if not self.spaces:
            keep = classes()[cp[starts]] != SPACE
            starts, stops = starts[keep], stops[keep]
        if self.known > MAX_WORDS:
            self._reset()
        codes = self._codes(text, cp, starts, stops)
        size = self.size[codes]
        before = np.cumsum(size) - size
        flat = self.flat[np.repeat(self.first[codes] - before, size) + np.arange(int(size.sum()))]
        total = np.concatenate([[0], np.cumsum(size)])
        at = np.concatenate([[0], np.searchsorted(starts, ends, "left")])
        return flat, np.diff(total[at])

    def _codes(self, text: str, cp: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The number of each word in the table of encoded words; new words are encoded and added."""
        hashes = hash_slices(cp, starts, stops)
        codes = self.codes.find(hashes)
        unknown = np.flatnonzero(codes < 0)
        if len(unknown):
            keys, first, again = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            at = unknown[first]
            flat, size = self.encode_words([text[a:b] for a, b in zip(starts[at].tolist(), stops[at].tolist())])
            self.codes.add(keys, np.arange(self.known, self.known + len(keys), dtype=np.int32))
            codes[unknown] = self.known + again
            self.known += len(keys)
            self.first = np.append(self.first, len(self.flat) + np.cumsum(size) - size)
            self.flat, self.size = np.append(self.flat, flat.astype(np.uint32)), np.append(self.size, size)
        return codes


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizer of a file, without truncation and padding and on one thread."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _simple(text: str) -> bool:
    """Only Latin letters and plain marks: already composed, and lower-cased the same way everywhere."""
    return text.isascii() or not _UNUSUAL.search(text)


_UNUSUAL = re.compile("[^\x00-įı-ʯ‐-‧]")


@functools.cache
def library_encoder(path: str) -> WordEncoder:
    """Encodes as the tokenizers library does with the byte-level or word BPE file at ``path``."""
    tokenizer = load_tokenizer(path)
    lower = tokenizer.normalizer is not None

    merges = merges_of(path)

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return merges.encode([w.encode() for w in words])

    specials = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    return WordEncoder(encode_words, spaces=not lower, specials=specials, prepare=str.lower if lower else None,
                       simple=_simple, whole=lambda t: tokenizer.encode(t, add_special_tokens=False).ids)
