"""Token counts of whole texts without encoding them."""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe_codec import CONTROLS, FIRST_MARK, REMEMBERED, slices
from .vocabulary import Vocabulary, spelled

#: How byte-level tokenizers split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Texts that can't be cut at each space: white space runs, and the mark used
#: for cutting.
UNEVEN = re.compile(r"\s\s|\x00")


class TokenCounter:
    """Counts tokens of a byte-level vocabulary.

    A word that the vocabulary is proven to encode as one token counts as one
    at sight; only other words are merged. Texts are cut at single spaces,
    which always start a word, and counts of pieces met before are looked up.
    """

    def __init__(self, tokenizer_json: str):
        self.vocabulary = Vocabulary(tokenizer_json)
        self.whole = self.vocabulary.whole
        self.rules = Tokenizer.from_str(tokenizer_json)
        self.special = re.compile("|".join(map(re.escape, self.vocabulary.special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def _words(self, text: str) -> list[str]:
        if max(text, default="") < FIRST_MARK and not CONTROLS.search(text):
            return [spelled(w) for w in WORDS.findall(text)]
        return [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(text)]

    def _counts(self, pieces: Iterable[str]) -> dict[str, int]:
        """Tokens of each piece, split into words on its own."""
        whole, merge = self.whole, self.rules.model.tokenize
        return {p: sum([1 if w in whole else len(merge(w)) for w in self._words(p)]) for p in pieces}

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; special tokens named in it count as one."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts, totals = [], [0] * len(texts)
        for i, text in enumerate(texts):
            if text and "<|" in text:
                cut = self.special.split(text)
                totals[i] = len(cut) - 1
                parts += [(i, part) for part in cut if part]
            elif text:
                parts.append((i, text))
        pieces = [(i, [t] if UNEVEN.search(t) else t.replace(" ", "\0 ").split("\0")) for i, t in parts]
        self.known.update(self._counts(set(chain.from_iterable(p for _, p in pieces)).difference(self.known)))
        for i, found in pieces:
            totals[i] += sum(map(self.known.__getitem__, found))
        return totals


@lru_cache(maxsize=1)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """The counter of a worker process, kept from one task to the next."""
    return TokenCounter(tokenizer_json)


def count_tokens(df: DataFrame, tokenizer_json: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every text in bytes and tokens.

    One row per input row: the id column as it is, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). Null and
    empty texts count zero. Other input columns are ignored, repeated rows
    stay, and no row moves between machines.
    """
    file = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = df.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text_"))
    key = rows.schema[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(file.value)
        for batch in batches:
            counts = [n for _, texts in slices(batch.column(2)) for n in counter.count(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], [key.name, "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(run, f"`{key.name}` {key.dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
