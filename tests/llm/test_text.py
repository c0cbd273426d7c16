import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from quadrant.llm import exact_index, languages, line_rules, quality_model, queries, repeats, warc
from quadrant.llm.suffixes import suffix_order

SCHEMA = "doc_id long, text string, digest string, runs string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts], SCHEMA)


@pytest.fixture()
def joins(spark, monkeypatch):
    """The column and the plan of every join that is built during the test."""
    frame, found = type(spark.range(0)), []
    join = frame.join

    def noted(left, right, on=None, how=None):
        both = join(left, right, on, how)
        found.append((on, both._jdf.queryExecution().executedPlan().toString()))
        return both

    monkeypatch.setattr(frame, "join", noted)
    return found


def test_digest_index_over_two_batches(spark):
    index = f"index_{random.randrange(10**9)}"
    first = _docs(spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "a"), (None, "b"), (9, "A")])
    rows = exact_index.add_batch(first, index).collect()
    assert len(rows) == 8
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in rows if r.kept) == [
        ("2", "2", 4), ("4", "4", 2), ("9", "9", 1), ("None", "None", 1)]
    second = exact_index.add_batch(_docs(spark, [(50, "a"), (51, "new"), (52, "new")]), index).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in second} == {(50, 2, False), (51, 52, False), (52, 52, True)}
    assert spark.table(index).count() == 5
    kept = exact_index.keep_first(first, index + "_b")
    assert kept.columns == first.columns and kept.count() == 4
    assert exact_index.add_batch(first.where("false"), index + "_c").count() == 0


def test_first_batch_is_compared_with_the_index(spark, scratch, joins):
    docs = _docs(spark, [(1, "a"), (2, "a"), (3, "b")])
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = queries.exact_duplicates(spark, scratch).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)}
    assert any("SortMergeJoin" in plan and "LeftAnti" in plan for _, plan in joins)


def test_line_counts_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\n", "one", "a b c d e a b c d e", "same line\nsame line\n \n \nsame line ", "x " * 300]
    texts += [" ".join(rng.choice("abcd") for _ in range(rng.randrange(40))).replace("d", "#\n|é") for _ in range(40)]
    found = {r.doc_id: r for r in line_rules.clean(_docs(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_lines_are_removed_before_documents_are_judged(spark):
    prose = "The river rose slowly that spring, and nobody in the village was surprised by it."
    page = "Home | News | Sport | Weather | About\n" + prose + "\nAll rights reserved."
    good, bad = line_rules.clean(_docs(spark, [(1, page), (2, "BUY NOW!! CHEAP!! BEST!! DEALS!! TODAY!! ONLY!! HERE!! CLICK!! THIS!! LINK!!")])).orderBy("doc_id").collect()
    assert good.kept and good.cleaned_text == prose and not bad.kept


def test_documents_that_lose_most_of_their_text_are_rejected(spark):
    prose = "The river rose slowly that spring, and nobody in the village was surprised by it."
    links = "Home | News | Sport | Weather | About\nMaps | Trains | Hotels | Tickets | Contact"
    more = links + "\nBooks | Films | Music | Theatre | Museums | Galleries | Parks | Gardens"
    some, most = line_rules.clean(_docs(spark, [(1, links + "\n" + prose), (2, more + "\n" + prose)])).orderBy("doc_id").collect()
    assert some.lost == 0.5 and some.kept
    assert 0.6 < most.lost < 0.7 and not most.base_failed and not most.kept


def test_archive_round_trip(spark, scratch):
    long = "é<p>" * 400 + "\r\n\r\nWARC/1.1\r\n"  # looks like a record on purpose
    rows = [(1, "http://a/1", long), (2, "http://a/2", long), (3, None, None), (4, "u", "small"), (5, "u", "small"), (None, "n", "x"), (2, "http://a/2", long)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, sha1 string")
    warc.write_archives(pages, f"{scratch}/w")
    found = warc.captures(spark, f"{scratch}/w").collect()
    expected = [(str(i), len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i == 1 else "response",
                 2 if i == 1 else None) for i, _, h in rows]
    assert sorted(map(str, expected)) == sorted(str((str(r.page_id), *r[1:5])) for r in found)
    assert all(r.capture.request.record_id and r.capture.metadata.record_id for r in found)
    warc.write_archives(pages.where("false"), f"{scratch}/none")
    assert warc.captures(spark, f"{scratch}/none").count() == 0


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(0)
    for _ in range(500):
        symbols = rng.integers(0, int(rng.integers(1, 5)), int(rng.integers(0, 30)))
        assert suffix_order(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


def test_repeats_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9)))
    passage = " ".join(word() for _ in range(80))
    texts = [None, "", "short", "z" * 450, "ab" * 150, passage, passage]
    for _ in range(25):
        own = [word() for _ in range(rng.randrange(5, 90))]
        start = rng.randrange(100)
        own.insert(rng.randrange(len(own)), passage[start:start + rng.randrange(150, 350)])
        texts.append(" ".join(own))
    raw = [(t or "").encode() for t in texts]
    counts = Counter(r[i:i + 200] for r in raw for i in range(len(r) - 199))
    docs = _docs(spark, list(enumerate(texts)))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, r in enumerate(raw):
        gone = {k + j for k in range(len(r) - 199) if counts[r[k:k + 200]] > 1 for j in range(200)}
        kept = bytes(b for k, b in enumerate(r) if k not in gone)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == (
            len(r), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())
    cut = repeats.cut_repeats(docs)
    assert cut.columns == docs.columns and {r.doc_id: r.text for r in cut.collect()}[2] == "short"
    assert repeats.remove_repeats(docs.where("false")).count() == 0


def test_lists_of_repeats_are_not_broadcast(spark, joins):
    docs = _docs(spark, [(1, "word " * 200), (2, "word " * 300)])
    assert [r.n_removed for r in repeats.remove_repeats(docs).orderBy("doc_id").collect()] == [1000, 1500]
    assert [r.text for r in repeats.cut_repeats(docs).collect()] == ["", ""]
    plans = [plan for on, plan in joins if on in ("carrier", "_carrier")]
    assert len(plans) == 4 and all("SortMergeJoin" in p and "Broadcast" not in p for p in plans)


def test_languages_of_mixed_text(spark):
    # made-up sentences in two languages and two scripts
    english = "the weather in the north is cold and the people there like to talk about it"
    german = "das wetter im norden ist kalt und die leute dort reden gerne immer wieder darüber"
    russian = "погода на севере холодная и люди там любят говорить о ней каждый день"
    rows = [(english, "en"), (german, "de"), (russian, "ru"), (None, "en"), ("x", None)] * 5
    model = languages.train(spark.createDataFrame(rows, "text string, lang string"))
    docs = _docs(spark, [(1, english), (2, german.upper()), (3, f"{english}. {german}. {german}"), (4, "123 !!"), (5, None), (6, russian + " ok")])
    found = {r.doc_id: r for r in languages.identify(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "de", "de", "und", "und", "ru"]
    assert [s.lang for s in found[3].spans] == ["en", "de"] and abs(found[3].spans[1].start - len(english)) < 20
    assert found[5].score == 0 and all(0 <= r.score <= 1 for r in found.values())


def test_best_path_equals_plain_viterbi():
    rng = np.random.default_rng(1)
    sizes = np.array([0, 1, 5, 64, 65, 200])
    scores = rng.normal(size=(sizes.sum(), 3)).astype(np.float32) * 3
    path, at = languages.best_path(scores, sizes, 4.0), 0
    value = lambda p, s: sum(s[i, k] for i, k in enumerate(p)) - 4.0 * sum(a != b for a, b in zip(p, p[1:]))
    for n in sizes:
        own, best = scores[at:at + n], [(0.0, [])]
        for row in own:
            best = [max((v + row[k] - (4.0 if p and p[-1] != k else 0), p + [k]) for v, p in best) for k in range(3)]
        assert value(path[at:at + n], own) == pytest.approx(max(v for v, _ in best), abs=1e-3)
        at += n


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choice(["river", "stone", "walks", "slowly", "bright", "morning"]) for _ in range(40)) + "."
    bad = lambda: " ".join(rng.choice(["BUY!!", "$$$", "click", "river", "free***"]) for _ in range(40))
    docs = _docs(spark, [(i, good() if i % 3 else bad()) for i in range(300)] + [(None, None), (1000, "")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (6, 7)], "doc_id long, quality int")
    model = quality_model.train(docs, labels)
    found = quality_model.score(docs, model).collect()
    assert len(found) == 302 and all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found if r.doc_id is not None and 200 <= r.doc_id < 300)
    assert quality_model.keep_good(docs, model).columns == docs.columns
    one_class = quality_model.train(docs, labels.where("quality = 1"))
    assert len({r.score for r in quality_model.score(docs, one_class).collect()}) == 1


def test_long_lines_in_other_scripts_and_cut_off_ones_stay(spark):
    hindi = " ".join(f"{word}{'अआइईउऊ'[i]}" for i in range(6) for word in ["नदी", "के", "किनारे", "एक", "पुराना", "गाँव"]) + "।"
    words = [f"word{i}" for i in range(60)]
    cut_off = " ".join(words[:20]) + ". " + " ".join(words[20:])
    lines = line_rules.clean(_docs(spark, [(1, hindi), (2, cut_off), (3, " ".join(words))])).orderBy("doc_id").collect()
    assert [bool(r.cleaned_text) for r in lines] == [True, True, False]


def test_more_than_127_languages_fit_a_path():
    scores = np.zeros((40, 200), np.float32)
    scores[:20, 150], scores[20:, 199] = 50, 50
    assert languages.best_path(scores, np.array([40])).tolist() == [150] * 20 + [199] * 20


def test_quality_without_labels(spark):
    docs = _docs(spark, [(1, "some text"), (2, None)])
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    none, one = quality_model.train(docs, labels.where("false")), quality_model.train(docs, labels)
    assert {r.score for r in quality_model.score(docs, none).collect()} == {0.5}
    assert all(r.score > 0.5 for r in quality_model.score(docs, one).collect())
    assert quality_model.score(docs.where("false"), quality_model.train(docs.where("false"), labels)).count() == 0
