"""Byte-pair merging of many words at a time."""

from __future__ import annotations

import functools
import heapq
import json

import numpy as np

from quadrant.llm.hashing import HashIndex

NO_RANK = np.int32(2**31 - 1)
LONG_WORD = 48  # bytes; longer words are merged one by one with a heap


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Merges:
    """The merge rules of a vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        shown = byte_characters()
        self.inner = np.array([vocab[c] for c in shown], np.int32)
        self.last = np.array([vocab[c + end] for c in shown], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocab[p[i]] for p in pairs], np.uint64) for i in (0, 1))
        self.merged = np.array([vocab[a + b] for a, b in pairs] + [0], np.int32)
        self.index = HashIndex(4 * len(pairs))
        keys, first = np.unique(left << np.uint64(32) | right, return_index=True)
        self.index.add(keys, first.astype(np.int32))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = self.index.find(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))
        return np.where(found < 0, NO_RANK, found)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(flat ids, ids per word) of non-empty words."""
        sizes = np.array([len(w) for w in words], np.int64)
        data, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        counts = np.zeros(len(words), np.int64)
        rows, order = [], []
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            if size > LONG_WORD:
                for i in own:
                    ids = self._encode_long(data[starts[i]:starts[i] + size])
                    rows.append(ids)
                    order.append(np.full(len(ids), i))
                    counts[i] = len(ids)
                continue
            raw = data[starts[own][:, None] + np.arange(size)]
            symbols = self.inner[raw]
            symbols[:, -1] = self.last[raw[:, -1]]
            symbols, counts[own] = self._merge(symbols)
            filled = np.arange(symbols.shape[1]) < counts[own][:, None]
            rows.append(symbols[filled])
            order.append(np.repeat(own, counts[own]))
        if not rows:
            return np.zeros(0, np.uint32), counts
        return np.concatenate(rows)[np.argsort(np.concatenate(order), kind="stable")].astype(np.uint32), counts

    def _merge(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges in all rows at once, each time the best pair of each row that has one."""
        n, width = symbols.shape
        out, counts = symbols.copy(), np.full(n, width)
        rows, now = np.arange(n), symbols
        ranks = np.full((n, width), NO_RANK)
        if width > 1:
            ranks[:, :-1] = self.ranks(now[:, :-1].ravel(), now[:, 1:].ravel()).reshape(n, width - 1)
        while True:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            live = best < NO_RANK
            if not live.all():
                ended = rows[~live]
                out[ended, :now.shape[1]], counts[ended] = now[~live], now.shape[1]
                rows, now, ranks, at, best = rows[live], now[live], ranks[live], at[live], best[live]
            if not len(rows):
                return out, counts
            # the right half of the pair goes: all columns after it move one to the left
            lines, after = np.arange(len(rows)), np.arange(now.shape[1] - 1) > at[:, None]
            now = np.where(after, now[:, 1:], now[:, :-1])
            ranks = np.where(after, ranks[:, 1:], ranks[:, :-1])
            now[lines, at] = self.merged[best]
            last = at == now.shape[1] - 1
            ranks[lines, at] = NO_RANK
            i, j = lines[~last], at[~last]
            ranks[i, j] = self.ranks(now[i, j], now[i, j + 1])
            i, j = lines[at > 0], at[at > 0]
            ranks[i, j - 1] = self.ranks(now[i, j - 1], now[i, j])

    def _encode_long(self, data: np.ndarray) -> np.ndarray:
        """The same merges for one long word, by a heap of pairs over a linked list."""
        n = len(data)
        symbols = self.inner[data]
        symbols[-1] = self.last[data[-1]]
        after, before = np.arange(1, n + 1).tolist(), np.arange(-1, n - 1).tolist()
        ranks = self.ranks(symbols[:-1], symbols[1:])
        symbols = symbols.tolist()
        heap = [(int(ranks[i]), i, symbols[i], symbols[i + 1]) for i in np.flatnonzero(ranks < NO_RANK).tolist()]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue
            symbols[i], symbols[j] = int(self.merged[rank]), -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < n:
                    rank = self.rank(symbols[left], symbols[right])
                    if rank < NO_RANK:
                        heapq.heappush(heap, (rank, left, symbols[left], symbols[right]))
        return np.array([s for s in symbols if s >= 0], np.int32)

    def rank(self, left: int, right: int) -> int:
        return int(self.ranks(np.array([left]), np.array([right]))[0])


@functools.cache
def merges_of(path: str) -> Merges:
    return Merges(path)
