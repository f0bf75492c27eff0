"""Aligned tokens against a walk over both tokenizers' own output."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from market_lake.llm import token_alignment
from market_lake.llm.queries import tokenizer_file

#: Made-up texts with white space runs, control strings and characters that one side spells differently.
TEXTS = [
    None, "", " ", "a", "It's 12 o'clock, isn't it?", "two  spaces\n\nand \n lines ", " lead", "trail ", "a<|endoftext|>b <s>", "under▁score", "日本語 テキスト 😀",
    "naïve café\r\n;\r }", "\x00\x1c x\x85y", "same text", "same text", "word " * 4000, "x" * 3000,
]  # made up for the test


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def walk(a_ids, a_tokens, b_ids, b_tokens):
    """Groups of two rows of tokens, byte by byte."""
    groups, a, b, at_a, at_b = [], [], [], 0, 0
    rest = iter(b_ids)
    for i in a_ids:
        a.append(i)
        at_a += len(a_tokens[i])
        while at_b < at_a:
            b.append(next(rest))
            at_b += len(b_tokens[b[-1]])
        if at_a == at_b:
            groups.append((a, b))
            a, b = [], []
    return groups


def test_groups_and_links(spark, model):
    spec = tokenizer_file("byte_bpe_50k.json")
    a, b = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    a_tokens, b_tokens = token_alignment.byte_level_tokens(spec), token_alignment.piece_tokens(b)
    expected = []
    for text in TEXTS:
        a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if not b"".join(a_tokens[i] for i in a_ids) == b"".join(b_tokens[i] for i in b_ids) == f" {text}".encode():
            a_ids, b_ids = [], []
        expected.append((len(a_ids), len(b_ids), walk(a_ids, a_tokens, b_ids, b_tokens)))
    assert sum(not e[2] for e in expected) == 3  # null, empty and the one with a lower block

    counts = Counter((g[0][-1], g[1][-1]) for _, _, groups in expected for g in groups)
    most = defaultdict(int)
    for (_, token), n in counts.items():
        most[token] = max(most[token], n)
    alignment = token_alignment.TokenAlignment(spec, model)
    aligned = alignment.align_documents(spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int"))
    linked = alignment.count_links(aligned)
    assert {(r.a, r.b): r.n for r in linked.collect()} == counts
    for row in alignment.score_links(aligned, linked).collect():
        n_a, n_b, groups = expected[row.doc_id]
        links = [counts[g[0][-1], g[1][-1]] for g in groups]
        best = sum(counts[g[0][-1], g[1][-1]] == most[g[1][-1]] for g in groups)
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        assert (row.n_a, row.n_b, row.groups, row.n_links, row.n_best, row.count_sum) == (n_a, n_b, text, len(links), best, sum(links)), row.doc_id


def test_all_overlaps_are_found():
    groups_a, groups_b, a, b = token_alignment.align(np.array([2, 5, 6]), np.array([1, 3, 5, 6]))
    assert (groups_a.tolist(), groups_b.tolist()) == ([0, 0, 1], [0, 0, 0, 1])
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 3)]


def test_no_documents(spark, model):
    alignment = token_alignment.TokenAlignment(tokenizer_file("byte_bpe_50k.json"), model)
    aligned = alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert alignment.score_links(aligned, alignment.count_links(aligned)).count() == 0
