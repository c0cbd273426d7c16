import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from quadrant.llm import queries, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _expected(docs, target):
    """doc_id, n_features, weight, score and rank by the definition, one document at a time."""
    source, wanted = (Counter(b for _, t in rows for b in _features(t)[1]) for rows in (docs, target))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    rows = []
    for key, text in docs:
        words, buckets = _features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000))))
                     for b in buckets)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {id(r): i + 1 for i, r in enumerate(able[:5 * len(able) // 100])}
    return sorted((*r[:4], rank.get(id(r))) for r in rows)


def _texts():
    # made-up texts: two vocabularies, odd characters, very short and very long ones
    rng = random.Random(11)
    texts = [None, "", " \n", "One", "ÉCOLE école ÀB", "İstanbul\x00null\x7fdel", "日本語 text、mixed", "a-b_c'd 12e3", "x" * 3000]
    texts += [" ".join(rng.choice(["River", "stone", "été", "moon-", "7"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    return texts + [" ".join(f"W{rng.randrange(900)}" for _ in range(30_000))]


def test_query_equals_the_definition(spark, scratch):
    docs = [(i * 3, t) for i, t in enumerate(_texts())]
    target = [(1, "river stone moon"), (1, None), (2, "The river, été 7!")]
    spark.createDataFrame([(k, t, "clash", "clash") for k, t in docs], "doc_id long, text string, weight string, key string").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame(target, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = queries.resampled_documents(spark, scratch)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == _expected(docs, target)


@pytest.mark.parametrize("block", [1, 7, 100])
def test_blocks_give_the_same_features(block):
    for text in _texts()[:60]:
        raw = (text or "").encode()
        whole, parts = list(resampling.features(raw)), list(resampling.features(raw, block))
        assert sum(n for n, _ in whole) == sum(n for n, _ in parts) == _features(text)[0]
        assert Counter(c for _, cs in whole for c in cs) == Counter(c for _, cs in parts for c in cs)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    text = " ".join(["word"] * 25)
    docs = spark.createDataFrame([(5, text)] * 30 + [(None, text), (None, None)] + [(6, "few")] * 3, "doc_id long, text string")
    none = docs.where("false")
    rows = resampling.resample(docs, none, percent=50).collect()
    assert len(rows) == 35 and sorted(r.rank for r in rows if r.rank) == list(range(1, 16))
    assert {r.weight for r in rows if r.n_features == 0} == {0}
    assert resampling.resample(none, docs).count() == 0
