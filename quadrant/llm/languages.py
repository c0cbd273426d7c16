"""Language identification of mixed-language text.

The script of a word (from ranges of code points) narrows the candidate languages to
those seen in that script.  Each candidate scores the word by its character trigrams.
The best sequence of languages over all words, with a penalty for every switch
(Viterbi), labels spans; the language of most letters labels the document.

Trigram counts are gathered over all training rows; null texts and languages teach
nothing.  A null text, and one without letters, is ``und`` with score 0, as is every
text if nothing was learned.  Repeated and null keys keep their own rows; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.encoding import small_batches, text_batches
from quadrant.llm.words import LETTER, classes, code_points

BITS = 17
CHUNK = 64
SWITCH = 12.0  # natural log units that a change of language costs
UNKNOWN = "und"
# first code points of the ranges in which a script's letters lie
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
    (0xFB00, "other"), (0x20000, "han"),
]
_SCRIPT_STARTS = np.array([s for s, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_OF = np.array([_NAMES.index(name) for _, name in SCRIPTS])


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # log probability of each trigram place in each language
    candidates: np.ndarray  # script x language


def _words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """(trigram place of each letter, word starts, word stops, word scripts, number of the text of each word)."""
    text = "\n".join(texts).lower()
    if len(text) != sum(map(len, texts)) + len(texts) - 1:  # a letter whose lower case is longer
        text = "\n".join("".join(c.lower() if len(c.lower()) == 1 else c for c in t) for t in texts)
    cp = code_points(text)
    letter = np.concatenate([[False], classes()[cp] == LETTER, [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, stops = edges[::2], edges[1::2]
    shown = np.concatenate([[0], np.where(letter[1:-1], cp, 0), [0]]).astype(np.uint32)
    grams = (shown[:-2] * np.uint32(0x85EBCA6B)) ^ (shown[1:-1] * np.uint32(0xC2B2AE35)) ^ (shown[2:] * np.uint32(0x27D4EB2F))
    places = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    scripts = _SCRIPT_OF[np.searchsorted(_SCRIPT_STARTS, cp[starts], "right") - 1]
    ends = np.cumsum([len(t) + 1 for t in texts])
    return places, starts, stops, scripts, np.searchsorted(ends, starts, "right")


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in small_batches(batches, "text"):
        table = pa.Table.from_batches([batch])
        for language in table["lang"].unique().to_pylist():
            texts = table.filter(pa.compute.equal(table["lang"], language))["text"].to_pylist()
            own = totals.setdefault(language, np.zeros((1 << BITS) + len(_NAMES), np.int64))
            for a, b in text_batches(texts):
                places, starts, stops, scripts, _ = _words(texts[a:b])
                inside = np.zeros(len(places) + 1, np.int16)
                inside[starts], inside[stops] = 1, -1
                own += np.bincount(np.concatenate([places[np.cumsum(inside[:-1]) > 0], (1 << BITS) + scripts]), minlength=len(own))
    for language, own in totals.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used)), pa.array(used), pa.array(own[used])],
                                         names=["lang", "place", "n"])


def train(docs: DataFrame, *, text: str = "text", language: str = "lang", least_share: float = 0.001) -> Model:
    """Count trigrams and scripts by language; a script counts for a language from ``least_share`` of its words."""
    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    found = (rows.mapInArrow(_counter, "lang string, place long, n long")
             .groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), (1 << BITS) + len(_NAMES)))
    counts[found["lang"].map({x: i for i, x in enumerate(languages)}).astype(int), found["place"].astype(int)] = found["n"]
    grams, scripts = counts[:, :1 << BITS] + 0.1, counts[:, 1 << BITS:]
    scores = np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32)
    return Model(languages, np.ascontiguousarray(scores),
                 (scripts > least_share * np.maximum(1, scripts.sum(axis=1, keepdims=True))).T)


def best_path(scores: np.ndarray, sizes: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language number of each word on the best path of each text.

    ``scores`` is words x languages, ``sizes`` the words per text.  Texts are cut into
    chunks that run side by side: first for every language before a chunk, to link the
    chunks of a text, then with the true scores before each, to find the path inside.
    """
    n_lang, chunks = scores.shape[1], -(-sizes // CHUNK)
    first = np.cumsum(chunks) - chunks
    total, ends = int(chunks.sum()), np.cumsum(sizes)
    place = np.repeat(first * CHUNK - (ends - sizes), sizes) + np.arange(len(scores))
    grid = np.zeros((total * CHUNK, n_lang), np.float32)
    grid[place] = scores
    grid = np.ascontiguousarray(grid.reshape(total, CHUNK, n_lang).transpose(1, 0, 2))
    across = np.full((total, n_lang, n_lang), -1e30, np.float32)
    across[:, np.arange(n_lang), np.arange(n_lang)] = 0
    for step in grid:
        across = np.maximum(across, across.max(axis=2, keepdims=True) - switch) + step[:, None]
    before = np.zeros((total, n_lang), np.float32)
    order = np.argsort(-chunks, kind="stable")
    now = np.zeros((len(sizes), n_lang), np.float32)
    longest = int(chunks.max(initial=0))
    live = [order[:int((chunks > k).sum())] for k in range(longest)]
    for k, texts in enumerate(live):
        at = first[texts] + k
        before[at] = now[texts] - now[texts].max(axis=1, keepdims=True)
        now[texts] = (before[at][:, :, None] + across[at]).max(axis=1)
    stays, sources = np.empty((CHUNK, total, n_lang), bool), np.empty((CHUNK, total), np.int16)
    value = before
    for t, step in enumerate(grid):
        sources[t] = value.argmax(axis=1)
        best = value.max(axis=1, keepdims=True) - switch
        stays[t] = value >= best
        value = np.maximum(value, best) + step
    # back from every possible last language of a chunk, then choose chunk by chunk
    path = np.empty((CHUNK, total, n_lang), np.int16)
    state, lines = np.tile(np.arange(n_lang, dtype=np.int16), (total, 1)), np.arange(total)[:, None]
    for t in range(CHUNK - 1, -1, -1):
        path[t] = state
        state = np.where(stays[t][lines, state], state, sources[t][:, None])
    last, chosen = now.argmax(axis=1), np.zeros(total, np.int64)
    for k in range(longest - 1, -1, -1):
        texts = live[k]
        at = first[texts] + k
        chosen[at] = last[texts]
        last[texts] = state[at, last[texts]]
    return path[:, np.arange(total), chosen].T.reshape(-1)[place]


def label(texts: list[str], model: Model) -> tuple[list[str], np.ndarray, list[list[dict]]]:
    """(language, share of letters in it, spans) of each text; spans are start, end and lang."""
    places, starts, stops, scripts, owner = _words(texts)
    n, n_lang = len(texts), len(model.languages)
    if not len(starts) or not n_lang:
        return [UNKNOWN] * n, np.zeros(n), [[] for _ in texts]
    sizes = stops - starts
    inside = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
    scores = np.add.reduceat(model.scores[places[inside]], np.cumsum(sizes) - sizes)
    possible = model.candidates[scripts]
    possible |= ~possible.any(axis=1, keepdims=True)
    scores = np.where(possible, scores - scores.max(axis=1, keepdims=True), np.float32(-1e4))
    path = best_path(scores, np.bincount(owner, minlength=n))
    letters = np.bincount(owner * n_lang + path, weights=sizes, minlength=n * n_lang).reshape(n, n_lang)
    total = letters.sum(axis=1)
    names = [model.languages[i] if t else UNKNOWN for i, t in zip(letters.argmax(axis=1).tolist(), total.tolist())]
    spans: list[list[dict]] = [[] for _ in texts]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    new = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])]))
    for a, b in zip(new.tolist(), [*(new[1:] - 1).tolist(), len(path) - 1]):
        at = int(offsets[owner[a]])
        spans[owner[a]].append({"start": int(starts[a]) - at, "end": int(stops[b]) - at, "lang": model.languages[path[a]]})
    return names, letters.max(axis=1) / np.maximum(total, 1), spans


def identify(docs: DataFrame, model: Model, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document: key, lang_pred, score (share of its letters) and spans in characters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in text_batches(texts):
                names, scores, spans = label(texts[a:b], shared.value)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(names), pa.array(scores),
                                                  pa.array(spans, pa.list_(span))], names=["key", "lang_pred", "score", "spans"])

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text))
            .mapInArrow(run, "key long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
            .withColumnRenamed("key", key))
