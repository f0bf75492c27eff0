"""Byte-pair encoding of whole texts, and decoding back."""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .vocabulary import Vocabulary, spelled

#: White space as the tokenizer splits at it, and the control characters that
#: ``str.split`` would also split at.
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
CONTROLS = re.compile("[\x1c-\x1f]")
#: Below this character nothing composes, so lower case is all that the
#: tokenizer's normal form changes, and these patterns split as it does.
FIRST_MARK = "\u0300"
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Encoded pieces a worker remembers before it starts anew.
REMEMBERED = 500_000
#: Characters of text encoded at a time.
SLICE = 2_000_000


class PieceEncoder:
    """Encodes texts piece by piece, a piece being what white space separates.

    Pieces met before are looked up, new ones are learnt together. Works for
    vocabularies whose words never hold white space.
    """

    def __init__(self):
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: Iterable[str]) -> None:
        raise NotImplementedError

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [([p for p in SPACE.split(t) if p] if CONTROLS.search(t) else t.split()) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(set(chain.from_iterable(pieces)).difference(self.known))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


@lru_cache(maxsize=1)
def trie_encoder(tokenizer_json: str) -> "TrieEncoder":
    """The encoder of a worker process, which keeps what it has learnt from
    one task to the next."""
    return TrieEncoder(tokenizer_json)


class TrieEncoder(PieceEncoder):
    """Encodes the words of new pieces together, by their trie."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.vocabulary = Vocabulary(tokenizer_json)
        self.rules = Tokenizer.from_str(tokenizer_json)
        self.special = re.compile("|".join(map(re.escape, self.vocabulary.special)) or r"(?!)")

    def _words(self, piece: str) -> list[str]:
        """Spelled words of a piece without special tokens."""
        if max(piece) < FIRST_MARK:
            piece = piece.lower()
            return [spelled(w) for w in ([piece] if piece.isalpha() else PARTS.findall(piece))]
        return [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(piece))]

    def _learn(self, pieces: Iterable[str]) -> None:
        words, plain, mixed = {}, {}, []
        for piece in pieces:
            if "<|" in piece and self.special.search(piece):
                mixed.append(piece)
            else:
                plain[piece] = found = self._words(piece)
                words.update(dict.fromkeys(found))
        for piece in mixed:
            for part in self.special.split(piece):
                if part:
                    plain[part] = found = self._words(part)
                    words.update(dict.fromkeys(found))
        ids = {w: b"".join(i.to_bytes(4, "little") for i in t) for w, t in self.vocabulary.encode_words(words).items()}
        self.known.update({p: b"".join([ids[w] for w in found]) for p, found in plain.items()})
        for piece in mixed:
            out, at = [], 0
            for m in self.special.finditer(piece):
                out += [self.known[piece[at : m.start()]] if m.start() > at else b"", self.vocabulary.special[m[0]].to_bytes(4, "little")]
                at = m.end()
            self.known[piece] = b"".join([*out, self.known[piece[at:]] if at < len(piece) else b""])


class TextDecoder:
    """Texts of ids: the tokens' strings with one space between them, for
    tokenizer files that name no decoder."""

    def __init__(self, vocabulary: Vocabulary):
        self.strings = vocabulary.strings

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, memoryview(ids).cast("I")))


def slices(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of rows with a bounded amount of text, and where each starts."""
    start, held, out = 0, 0, []
    for i, text in enumerate(texts):
        text = text.as_py()
        out.append(text)
        held += len(text or "")
        if held >= SLICE:
            yield start, out
            start, held, out = i + 1, 0, []
    if out:
        yield start, out


def encode_documents(df: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    One row per input row: the id column as it is, ``n_tokens``, ``ids``
    (little-endian unsigned 32-bit integers) and ``decoded``. Null and empty
    texts have no tokens and decode to an empty text. Special tokens named in
    a text become their ids. Other input columns are ignored, and repeated
    rows stay. No row moves between machines.
    """
    file = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = df.select(F.col(id_col), F.col(text_col).cast("string").alias("text" if id_col != "text" else "text_"))
    key = rows.schema[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(file.value)
        decoder = TextDecoder(encoder.vocabulary)
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(map(decoder.decode, ids), pa.string()),
                    ],
                    [key.name, "n_tokens", "ids", "decoded"],
                )

    return rows.mapInArrow(run, f"`{key.name}` {key.dataType.simpleString()}, n_tokens long, ids binary, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token counts with digests of the ids and of the decoded text."""
    return encoded.select(
        encoded.columns[0],
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
