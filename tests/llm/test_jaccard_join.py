import random
from pathlib import Path

import numpy as np

from quadrant.llm import jaccard_join, queries
from quadrant.llm.components import stored_for_now
from quadrant.session import checkpoint_root

SCHEMA = "doc_id long, text string, node string, label string"


def _grams(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def _expected(rows, size, percent):
    """Smallest key reachable through links, from all pairs."""
    sets = [_grams(t, size) for _, t in rows]
    least = [k for k, _ in rows]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return sorted((k, len(s), c) for (k, _), s, c in zip(rows, sets, least))


def _texts(seed):
    # made-up texts: groups of copies with changed words, one passage that many share, short ones and empties
    rng = random.Random(seed)
    passage = " ".join(f"common{i}" for i in range(40))
    texts = [None, "", " \n", "one", "One", "one two three", "one  two\tthree", "one two three four", "x" * 5000]
    for _ in range(14):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.randrange(10, 250))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy) + (" " + passage if rng.random() < 0.3 else ""))
    return texts


def test_query_equals_all_pairs(spark, scratch):
    rows = [(2000 - 3 * i, t) for i, t in enumerate(_texts(1))]
    spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = queries.similar_documents(spark, scratch)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == _expected(rows, 4, 85)


def test_other_thresholds_repeated_and_empty_rows(spark):
    rows = [(i, t) for i, t in enumerate(_texts(2))]
    rows += rows[20:25]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert sorted(map(tuple, jaccard_join.similar_documents(docs, words=2, percent=60).collect())) == _expected(rows, 2, 60)
    assert jaccard_join.similar_documents(docs.where("false")).count() == 0
    nameless = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (None, "g"), (None, None)], "doc_id long, text string")
    assert sorted(str(r.component_id) for r in jaccard_join.similar_documents(nameless).collect()) == ["7", "7", "None", "None"]


def test_prefixes_hold_the_rarest_and_always_meet():
    rng = np.random.default_rng(1)
    table = rng.integers(0, 5, 1 << jaccard_join.COUNT_BITS)
    for _ in range(300):
        shared = rng.integers(0, 1 << 63, rng.integers(1, 80)).astype(np.uint64) * np.uint64(2)
        own = [np.sort(np.concatenate([shared, rng.integers(0, 1 << 63, rng.integers(0, 12)).astype(np.uint64)])) for _ in range(2)]
        flat, length = jaccard_join.prefixes(np.concatenate(own), np.array([len(o) for o in own]), table, 80)
        a, b = set(flat[:length[0]].tolist()), set(flat[length[0]:].tolist())
        union = len(set(own[0].tolist()) | set(own[1].tolist()))
        assert 100 * len(shared) < 80 * union or a & b


def test_pairs_go_on_only_where_a_first_shared_ngram_can_lie(spark):
    # sets of 100 at 85 % share 92 n-grams or more, so the first one is among the first 9 of both
    pairs = spark.createDataFrame([(100, 100, 0, 8), (100, 100, 8, 8), (100, 100, 9, 9), (100, 100, 14, 14), (100, 117, 0, 17), (100, 117, 1, 17)],
                                  "n_a long, n_b long, at_a int, at_b int")
    assert [r[0] for r in pairs.select(jaccard_join._first(85)).collect()] == [True, True, False, False, True, False]


def test_full_sets_are_deleted_after_use(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "quadrant"
    kept = {p for name in ("sets", "prefixes") for p in root.glob(f"{name}/*")}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(_texts(3))], "doc_id long, text string")
    assert jaccard_join.similar_documents(docs).count() == docs.count()
    assert {p for name in ("sets", "prefixes") for p in root.glob(f"{name}/*")} <= kept
    with stored_for_now(docs, "sets") as table:
        assert table.count() == docs.count() and len(list(root.glob("sets/*"))) > 0
