import hashlib
import os
import zlib

import numpy as np
import pytest

from quadrant.llm import lexicon, packed_ids, packing
from quadrant.llm.encoding import library_encoder, load_tokenizer, tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

# made-up texts with odd spacing, contractions, scripts, marks and very long words
TEXTS = ["", None, "a", "It's don't WE'LL we'll 'sabc 'lx", "a  b\n\n c  ", "  's ''s 'llama", "12 345 a1b2", "é x ñ é",
         "日本 語 テスト", "<|endoftext|>a <|endoftext|>", "\n", "x\t\ty\t z ", "a’s “q”", "½ ² \x00 \x85  ", "x" * 300,
         "ab" * 1000 + " " + "é" * 70, "=" * 48, "=" * 49, "the quick " * 3000, "Σας İ", "same", "same", "🙂🙂 ok"]
SCHEMA = "doc_id long, text string, start string, piece string, key string"


def _docs(spark, texts=TEXTS):
    rows = [(i, t, "other", "other", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "null key", None, None, None), (3, TEXTS[3], None, None, None)], SCHEMA)


def _ids(tokenizer, text, end=()):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, *end], "<u4")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_library(name):
    path = tokenizer_file(name)
    texts = [t or "" for t in TEXTS]
    ids, sizes = library_encoder(path).encode(texts)
    expected = [_ids(load_tokenizer(path), t).tolist() for t in texts]
    assert [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])] == expected


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31])
def test_bit_packing_round_trip_and_random_access(width):
    ids = np.random.default_rng(1).integers(0, 1 << width, 1000).astype(np.uint32)
    data = packed_ids.pack(ids, width)
    assert len(data) == -(-1000 * width // 8)
    assert (packed_ids.unpack(data, width, 1000) == ids).all()
    assert (packed_ids.unpack(data, width, 77, 511) == ids[511:588]).all()


def test_store_keeps_every_document_in_key_order(spark, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    packed_ids.write_ids(_docs(spark), f"{scratch}/ids", path, end_id=2)
    rows = packed_ids.read_ids(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [r.key for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    tokenizer, start = load_tokenizer(path), 0
    for r in rows:
        text = "null key" if r.key is None else TEXTS[r.key]
        assert np.frombuffer(r.ids, "<u4").tolist() == _ids(tokenizer, text, [2]).tolist()
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens
    packed_ids.write_ids(_docs(spark).where("false"), f"{scratch}/none", path)
    assert packed_ids.read_digests(spark, f"{scratch}/none").count() == 0


def test_packing_places_each_piece_once_without_gaps(spark):
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_pieces(packing.token_pieces(_docs(spark, TEXTS * 8), path)).collect()
    tokenizer, by_doc, by_sequence = load_tokenizer(path), {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert len(by_doc) == 8 * len(TEXTS) + 1
    for doc, pieces in by_doc.items():
        if doc in (None, 3):
            continue
        ids = _ids(tokenizer, (TEXTS * 8)[doc], [0])
        expected = [(k // 2048, k, len(ids[k:k + 2048]), zlib.crc32(ids[k:k + 2048].tobytes())) for k in range(0, len(ids), 2048)]
        assert sorted((p.piece, p.start, p.length, p.ids_crc32) for p in pieces) == expected
    for pieces in by_sequence.values():
        end = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 2048
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 2048) + 3
    assert packing.pack_pieces(packing.token_pieces(_docs(spark).where("false"), path)).count() == 0


def test_lexicon_codec_round_trip(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = load_tokenizer(path)
    for words in (3, 50_000):
        rows = lexicon.encode(_docs(spark), path, lexicon_words=words).collect()
        assert len(rows) == len(TEXTS) + 2
        for r in rows:
            text = "null key" if r.doc_id is None else TEXTS[r.doc_id] or ""
            assert np.frombuffer(r.ids, "<u4").tolist() == _ids(tokenizer, text).tolist() and r.decoded == text
    digests = {r.doc_id: r for r in lexicon.encode(_docs(spark), path, digests=True).collect()}
    assert digests[12].ids_sha256 == hashlib.sha256(_ids(tokenizer, TEXTS[12]).tobytes()).hexdigest()
    assert digests[12].decoded_sha256 == hashlib.sha256(TEXTS[12].encode()).hexdigest()
    assert lexicon.encode(_docs(spark).where("false"), path).count() == 0


def test_automaton_numbers_words_in_order():
    words = sorted({w.encode() for w in "tap taps top tops stop stops a at atop é".split()})
    found = lexicon.Lexicon(lexicon.Lexicon.compile(words, tokenizer_file("byte_bpe_50k.json")))
    assert found.find(words).tolist() == list(range(len(words)))
    assert found.find([b"t", b"topsy", b"zz"]).tolist() == [-1, -1, -1]
    assert len(found.final) < sum(map(len, words))
