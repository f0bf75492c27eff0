"""Encoding, storage and counting of tokens against the tokenizers library."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from market_lake.llm import bpe_codec, token_counts, token_store
from market_lake.llm.queries import tokenizer_file
from market_lake.llm.vocabulary import Vocabulary, spelled

#: Made-up texts with everything that splits or changes in an odd way.
ODD = [
    None, "", " \n\t ", "Hello wörld's ÉÀ İΣ ΑΣ", "x<|endoftext|>y<|endoftext|>  <|startoftext|>", "<|ENDOFTEXT|> <|endof", "日本 😀 \x00 á ﬁ",
    "a\x1cb\x85c\xa0d e​f", "it's 'S don't I'll 12a3", "a \n \nb  c\n", " lead trail ", "a" * 3000, "same text", "same text",
]  # made up for the test
ROWS = [(i if i != 3 else None, t, "x", 1) for i, t in enumerate(ODD)]
SCHEMA = "doc_id long, text string, ids string, n_tokens int"


@pytest.fixture(scope="module")
def words():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def byte_level():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_trie_encodes_words_like_the_library(name):
    spec = tokenizer_file(name)
    model, rng = Tokenizer.from_str(spec).model, random.Random(5)
    some = {spelled("".join(rng.choice(letters) for _ in range(rng.randint(1, 24)))) for letters in ("ab", "thersand", "é!1x") for _ in range(500)}
    assert Vocabulary(spec).encode_words(some) == {w: [t.id for t in model.tokenize(w)] for w in some}


def test_texts_round_trip_like_the_library(spark, words):
    library = Tokenizer.from_str(words)
    got = bpe_codec.encode_documents(spark.createDataFrame(ROWS, SCHEMA), words).collect()
    assert len(got) == len(ROWS)
    expected = []
    for number, text, *_ in ROWS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((number, len(ids), np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    key = lambda r: (r[0] is None, r[0])
    assert sorted(((r.doc_id, r.n_tokens, bytes(r.ids), r.decoded) for r in got), key=key) == sorted(expected, key=key)


def test_digests_cover_ids_and_text(spark, words):
    row = bpe_codec.token_digests(bpe_codec.encode_documents(spark.createDataFrame([(1, None)], "doc_id long, text string"), words)).first()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row) == (1, 0, empty, empty)


def test_store_returns_documents_in_order(spark, words, tmp_path):
    library = Tokenizer.from_str(words)
    rows = [r for r in ROWS if r[0] is not None][::-1]
    token_store.write_tokens(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "store"), words)
    got = {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in token_store.read_tokens(spark, str(tmp_path / "store")).collect()}
    start, expected = 0, {}
    for number, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected[number] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == expected


def test_store_of_nothing(spark, words, tmp_path):
    token_store.write_tokens(spark.createDataFrame([], SCHEMA), str(tmp_path / "store"), words)
    assert token_store.read_tokens(spark, str(tmp_path / "store")).count() == 0


@pytest.mark.parametrize("n", [1, 63, 5000, 400_000])
def test_sections_decode_alone(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.01, n), 900).astype(np.uint32)
    used, counts = np.unique(ids, return_counts=True)
    scaled = 1 + counts * ((1 << token_store.SCALE) - len(used)) // n
    scaled[0] += (1 << token_store.SCALE) - scaled.sum()
    coder = token_store.Coder(used, scaled.astype(np.uint64))
    lanes, sections, states, words = coder.encode(ids)
    block = {"lanes": lanes, "n_ids": n, "words": words.tobytes(), "sections": sections.tolist(), "states": states.tobytes(), "crc32": zlib.crc32(ids), "block": 0, "shard": 0}
    assert (coder.decode_block(block) == ids).all()
    last, step = len(sections) - 1, lanes * token_store.SECTION
    assert (coder.decode(n - last * step, lanes, words, int(sections[last]), states[last]) == ids[last * step :]).all()
    with pytest.raises(ValueError, match="damaged"):
        coder.decode_block(block | {"crc32": 1})


def test_counts_match_the_library(spark, byte_level):
    library, rng = Tokenizer.from_str(byte_level), random.Random(1)
    texts = ODD + ["".join(rng.choice("ab \n\t'.1é\xa0\x85\x1c日\x00") for _ in range(rng.randint(1, 40))) for _ in range(500)]
    got = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), byte_level, limit=9).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 9)


