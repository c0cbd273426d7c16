import random

from pyspark.sql import functions as F

from quadrant.llm import near_duplicates
from quadrant.llm.components import merge_components


def _components(links, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_stars_chains_and_loops(spark):
    rng = random.Random(3)
    links = [(1, 1), (50, 40), (40, 60), (60, 50)] + [(100, n) for n in range(80, 120)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    chain = rng.sample(range(500, 540), 40)
    links += list(zip(chain, chain[1:]))
    nodes = sorted({n for link in links for n in link})
    labels = spark.createDataFrame([(n, n) for n in nodes], "node long, label long")
    found = merge_components(labels, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.label for r in found} == _components(links, nodes)


def _shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_groups_equal_brute_force(spark):
    # made-up texts: groups of copies with a few changed words, short ones, repeats and empties
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One", "one two three", "one  two\tthree", "x" * 5000]
    for _ in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.randrange(20, 300))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = [(1000 - i, t, "clash", "clash") for i, t in enumerate(texts)] + [(1000 - 5, texts[5], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, label string")
    sets = {i: _shingles(t, 5) for i, t, *_ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] | sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _components(links, sets)
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows) and {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in found)
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert near_duplicates.near_duplicates(docs.where(F.lit(False))).count() == 0
