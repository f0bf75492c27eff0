"""Which tokens of two tokenizers cover the same text.

Tokenizer A is a byte-level one (tokenizers library), tokenizer B a
sentencepiece model with byte fallback. Both see a text with one space before
it. A group is the shortest run of text at whose end tokens of both end; the
last A token and the last B token of a group are linked.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from .bpe_codec import CONTROLS, FIRST_MARK, slices
from .recent import Recent
from .token_counts import UNEVEN, WORDS
from .vocabulary import LETTERS, Vocabulary, spelled

#: Pieces that a worker remembers, in each of two generations.
REMEMBERED = 100_000
#: Where texts with white space runs are cut.
CUT = re.compile(r"(?<=\S)(?= \S)")


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary."""
    byte_of = {letter: byte for byte, letter in enumerate(LETTERS)}
    ids = Vocabulary(tokenizer_json).ids
    tokens = [b""] * (max(ids.values()) + 1)
    for string, i in ids.items():
        tokens[i] = bytes(map(byte_of.__getitem__, string))
    return tokens


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each token of a sentencepiece model; none for control tokens."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in pieces):
        raise ValueError("texts can't be cut at spaces: the model has tokens of several words")
    plain = lambda i, p: b"" if model.is_control(i) or model.is_unknown(i) else p.replace("▁", " ").encode()
    return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else plain(i, p) for i, p in enumerate(pieces)]


def possible_links(a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
    """All pairs that can end together, as ``a * len(b_tokens) + b`` in order.

    Of two tokens that end together, the shorter is the end of the longer. So
    a vocabulary's length in bytes bounds the pairs, however large the corpus.
    """
    by_a, by_b = defaultdict(list), defaultdict(list)
    for side, tokens in ((by_a, a_tokens), (by_b, b_tokens)):
        for i, token in enumerate(tokens):
            side[token].append(i)
    ends = lambda token: (token[k:] for k in range(len(token)))
    found = {a * len(b_tokens) + b for a, token in enumerate(a_tokens) for end in ends(token) for b in by_b.get(end, ())}
    found |= {a * len(b_tokens) + b for b, token in enumerate(b_tokens) for end in ends(token) for a in by_a.get(end, ())}
    return np.array(sorted(found), np.int64)


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Match two rows of tokens that cover the same bytes, given where each ends.

    Returns the group of each A token and of each B token, and all overlapping
    pairs of A and B positions. The tokens of both are sorted by start, and a
    group is over when the next start reaches the furthest end so far.
    """
    a_starts, b_starts = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.append(0, (starts[order][1:] >= reached[:-1]).cumsum())
    # B tokens over an A token: from the first that ends behind its start to the last that starts before its end.
    first = np.searchsorted(b_ends, a_starts, "right")
    n = np.searchsorted(b_starts, a_ends, "left") - first
    a = np.repeat(np.arange(len(n)), n)
    b = np.arange(len(a)) + np.repeat(first - n.cumsum() + n, n)
    return groups[: len(a_ends)], groups[len(a_ends) :], a, b


class Aligner:
    """Aligns texts piece by piece.

    No token of either vocabulary reaches across a single space, so the pieces
    between spaces are encoded and aligned by themselves. New pieces are
    aligned together, known ones are looked up.
    """

    def __init__(self, a_json: str, b_model: bytes, links: bytes):
        self.a, self.b = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        self.a_bytes, self.b_bytes = byte_level_tokens(a_json), piece_tokens(self.b)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        self.links = np.frombuffer(links, np.int64)
        #: Each id as text, followed by what separates it from the next one.
        self.width = max(len(self.a_bytes), len(self.b_bytes))
        self.written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self.width)], object)
        self.known = Recent(REMEMBERED)
        self.words = Recent(REMEMBERED, lambda word: [t.id for t in self.a.model.tokenize(spelled(word))])

    def _encode_a(self, pieces: list[str]) -> list[list[int]]:
        words = [None if max(p) >= FIRST_MARK or CONTROLS.search(p) else WORDS.findall(p) for p in pieces]
        self.words.tidy()
        ids = self.words.__getitem__
        return [
            self.a.encode(p, add_special_tokens=False).ids if w is None else ids(w[0]) if len(w) == 1 else [*chain.from_iterable(map(ids, w))]
            for p, w in zip(pieces, words)
        ]

    def _spelled(self, pieces: list[str], a: list[list[int]], b: list[list[int]]) -> bool:
        """Whether the tokens of both sides give the pieces back."""
        sides = ((self.a_bytes, a), (self.b_bytes, b))
        return all(b"".join(map(tokens.__getitem__, chain.from_iterable(ids))) == "".join(pieces).encode() for tokens, ids in sides)

    def _learn(self, pieces: list[str]) -> None:
        """Remember each piece's numbers of tokens, groups and links, or None
        where its tokens don't spell it."""
        a, b = self._encode_a(pieces), self.b.encode([p[1:] for p in pieces], num_threads=1)
        if not self._spelled(pieces, a, b):
            sound = [self._spelled([p], [i], [j]) for p, i, j in zip(pieces, a, b)]
            self.known.update({p: None for p, ok in zip(pieces, sound) if not ok})
            pieces, a, b = (list(compress(side, sound)) for side in (pieces, a, b))
        if not pieces:
            return
        a_to, b_to = (np.cumsum([len(ids) for ids in side]) for side in (a, b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        a_group, b_group, left, right = align(a_ends, b_ends)
        together = a_ends[left] == b_ends[right]
        left, right = left[together], right[together]
        links = np.searchsorted(self.links, a[left] * len(self.b_bytes) + b[right]).astype("<u4").tobytes()
        # "a1,a2|b1;" for each group: ids by group, those of A first.
        a_last, b_last = (np.append(g[1:] != g[:-1], True) for g in (a_group, b_group))
        order = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a_group, b_group])))
        written = self.written[np.concatenate([a + self.width * a_last, b + 2 * self.width * b_last])[order]].tolist()
        from_a = from_b = from_link = 0
        for piece, to_a, to_b, to_link in zip(pieces, a_to.tolist(), b_to.tolist(), (4 * np.searchsorted(left, a_to)).tolist()):
            self.known[piece] = to_a - from_a, to_b - from_b, "".join(written[from_a + from_b : to_a + to_b]), links[from_link:to_link]
            from_a, from_b, from_link = to_a, to_b, to_link

    def align_texts(self, texts: list[str | None]) -> list[tuple[int, int, str, bytes]]:
        """For each text its numbers of A and B tokens, the groups and the links."""
        pieces = []
        for text in texts:
            if not text:
                pieces.append([])
            elif UNEVEN.search(text) or text[0].isspace() or text[-1].isspace():
                pieces.append(CUT.split(" " + text))
            else:
                pieces.append(("\0 " + text.replace(" ", "\0 ")).split("\0")[1:])
        self._learn(self.known.unknown(chain.from_iterable(pieces)))
        out = []
        for some in pieces:
            found = [self.known[p] for p in some]
            if not found or None in found:
                out.append((0, 0, "", b""))
            else:
                a, b, groups, links = zip(*found)
                out.append((sum(a), sum(b), "".join(groups)[:-1], b"".join(links)))
        return out


@lru_cache(maxsize=1)
def aligner(a_json: str, b_model: bytes, links: bytes) -> Aligner:
    """The aligner of a worker process, which keeps what it has learnt from
    one task to the next."""
    return Aligner(a_json, b_model, links)


class TokenAlignment:
    """Alignment of two tokenizers, given as a byte-level tokenizer file and a
    sentencepiece model.

    ``links`` lists every pair of ids that can be linked; aligned documents
    name a linked pair by its position in it.
    """

    def __init__(self, a_json: str, b_model: bytes):
        b_tokens = piece_tokens(SentencePieceProcessor(model_proto=b_model))
        self.files, self.n_b = (a_json, b_model), len(b_tokens)
        self.links = possible_links(byte_level_tokens(a_json), b_tokens)

    def align_documents(self, df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Align every text.

        One row per input row: the id column, ``n_a`` and ``n_b`` (tokens),
        ``groups`` (ids of each group, such as ``a1,a2|b1;a3|b2,b3``) and
        ``links`` (one for each group, as little-endian unsigned 32-bit
        integers). Null and empty texts have no tokens, nor have texts that
        either tokenizer doesn't give back byte by byte. Other columns are
        ignored, repeated rows stay, and no row moves between machines.
        """
        shared = df.sparkSession.sparkContext.broadcast((*self.files, self.links.tobytes()))
        rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = aligner(*shared.value)
            for batch in batches:
                for start, texts in slices(batch.column(1)):
                    found = zip(*own.align_texts(texts))
                    arrays = [pa.array(values, kind) for values, kind in zip(found, (pa.int64(), pa.int64(), pa.string(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *arrays], ["id", "n_a", "n_b", "groups", "links"])

        out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, groups string, links binary")
        return out.withColumnRenamed("id", id_col)

    def count_links(self, aligned: DataFrame) -> DataFrame:
        """How often each pair of ids is linked in all documents: ``a``, ``b`` and ``n``."""
        shared = aligned.sparkSession.sparkContext.broadcast((self.links, self.n_b))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, n_b = shared.value
            total = np.zeros(len(pairs), np.int64)
            for batch in batches:
                for links in batch.column(0):
                    total += np.bincount(np.frombuffer(links.as_buffer(), "<u4"), minlength=len(total))
            used = np.flatnonzero(total)
            a, b = np.divmod(pairs[used], n_b)
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(total[used])], ["a", "b", "n"])

        return aligned.select("links").mapInArrow(run, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))

    def score_links(self, aligned: DataFrame, counts: DataFrame) -> DataFrame:
        """Add ``n_links``, ``n_best`` and ``count_sum`` to aligned documents.

        ``counts`` is what ``count_links`` returns, which the vocabularies
        bound. A link is best if no A token is linked to its B token more often.
        """
        rows = counts.toPandas()
        n = np.zeros(len(self.links), np.int64)
        n[np.searchsorted(self.links, rows["a"].to_numpy(np.int64) * self.n_b + rows["b"].to_numpy(np.int64))] = rows["n"]
        most = np.zeros(self.n_b, np.int64)
        np.maximum.at(most, self.links % self.n_b, n)
        shared = aligned.sparkSession.sparkContext.broadcast((n, n == most[self.links % self.n_b]))

        @F.pandas_udf("n_links long, n_best long, count_sum long")
        def score(links):
            n, best = shared.value
            found = [np.frombuffer(x, "<u4") for x in links]
            return pd.DataFrame({"n_links": [len(x) for x in found], "n_best": [best[x].sum() for x in found], "count_sum": [n[x].sum() for x in found]}, dtype="int64")

        return aligned.select("*", score("links").alias("score")).select(*(f"`{c}`" for c in aligned.columns), "score.*")
