"""Compact storage of token ids.

A store is two Parquet tables. ``frequencies`` holds how often each id occurs
in the corpus, scaled to a power of two and shared by all blocks. ``blocks``
holds the ids of whole documents in ascending order of their number, coded
with a range asymmetric numeral system. A block can be decoded alone, and each
of its sections too, from the coder states saved at its start.
"""

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe_codec import FIRST_MARK, SPACE
from .recent import Recent
from .storage import settled
from .vocabulary import spelled

#: Frequencies add up to 2 ** SCALE.
SCALE = 20
LOW = np.uint64(1 << 31)
#: Ids after which a block ends, at the end of a document.
BLOCK_IDS = 1 << 20
#: Ids interleaved in a block, and rounds of them in a section.
LANES, SECTION = 2048, 128
#: Documents of a block: a shard is a range of document numbers, ``first_id``
#: counts the ids of the shard before the block.
PLACE = "shard int, block int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>"


#: Characters below FIRST_MARK that are letters, numbers and white space for the tokenizer.
LETTERS, NUMBERS = (re.escape("".join(c for c in map(chr, range(ord(FIRST_MARK))) if category(c)[0] == kind)) for kind in "LN")
SPACES = "\t-\r \x85\xa0"
#: The words of a lower-cased text without other characters.
TEXT_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
BEYOND = re.compile(f"[{FIRST_MARK}-\U0010ffff]")
#: Words that a worker remembers, in each of two generations.
REMEMBERED = 100_000


class LibraryEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    Works for vocabularies that lower-case texts and drop white space. Texts
    with special tokens, or with characters that may change in other ways, go
    to the library piece by piece, a piece being what white space separates.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.words = Recent(REMEMBERED, lambda word: np.array([t.id for t in self.merge(spelled(word))], "<u4").tobytes())
        self.pieces = Recent(REMEMBERED, lambda piece: np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes())

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        self.words.tidy()
        self.pieces.tidy()
        lower = text.lower()
        if "<|" in text or not lower.isascii() and BEYOND.search(lower):
            return b"".join(map(self.pieces.__getitem__, filter(None, SPACE.split(text))))
        return b"".join(map(self.words.__getitem__, TEXT_WORDS.findall(lower)))


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> LibraryEncoder:
    """The encoder of a worker process, which keeps what it has learnt from
    one task to the next."""
    return LibraryEncoder(tokenizer_json)


class Coder:
    """Codes blocks of ids under one frequency table."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.size = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.size[ids] = frequencies
        self.start = np.cumsum(self.size) - self.size
        self.symbol = np.repeat(np.arange(len(self.size), dtype=np.uint32), self.size.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Lanes, word offset and states of each section, and all words."""
        lanes = max(1, min(LANES, len(ids) // 64))
        size, start = self.size[ids], self.start[ids]
        state, written, count = np.full(lanes, LOW), [], 0
        marks, states = [], []
        for step in range(-(-len(ids) // lanes) - 1, -1, -1):
            f, c = size[step * lanes : (step + 1) * lanes], start[step * lanes : (step + 1) * lanes]
            x = state[: len(f)]
            full = x >= f << np.uint64(63 - SCALE)
            words = x[full].astype(np.uint32)
            x = np.where(full, x >> np.uint64(32), x)
            whole = x // f
            state[: len(f)] = (whole << np.uint64(SCALE)) + (x - whole * f) + c
            written.append(words)
            count += len(words)
            if step % SECTION == 0:
                marks.append(count)
                states.append(state.copy())
        words = np.concatenate(written[::-1]) if written else np.empty(0, np.uint32)
        return lanes, count - np.array(marks[::-1], np.int64), np.array(states[::-1], np.uint64), words

    def decode(self, n: int, lanes: int, words: np.ndarray, offset: int, state: np.ndarray) -> np.ndarray:
        """The next ``n`` ids from saved states and the offset of their words."""
        out, state, mask = np.empty(n, np.uint32), state.copy(), np.uint64((1 << SCALE) - 1)
        for at in range(0, n, lanes):
            x = state[: min(lanes, n - at)]
            slot = x & mask
            ids = self.symbol[slot]
            x = self.size[ids] * (x >> np.uint64(SCALE)) + slot - self.start[ids]
            low = np.flatnonzero(x < LOW)
            x[low] = x[low] << np.uint64(32) | words[offset : offset + len(low)]
            offset += len(low)
            state[: len(x)] = x
            out[at : at + len(x)] = ids
        return out

    def decode_block(self, block: dict) -> np.ndarray:
        """All ids of a stored block, checked against its checksum."""
        lanes, n, words = block["lanes"], block["n_ids"], np.frombuffer(block["words"], "<u4")
        sections, states = block["sections"], np.frombuffer(block["states"], "<u8").reshape(-1, lanes)
        step = lanes * SECTION
        ids = [self.decode(min(step, n - i * step), lanes, words, sections[i], states[i]) for i in range(len(sections))]
        ids = np.concatenate(ids) if ids else np.empty(0, np.uint32)
        if zlib.crc32(ids) != block["crc32"]:
            raise ValueError(f"block {block['block']} of shard {block['shard']} is damaged")
        return ids


def scaled_frequencies(counts: DataFrame) -> DataFrame:
    """``counts`` (id, n) scaled to add up to 2 ** SCALE, each at least one.

    The table has a row for each vocabulary entry in use, however large the
    corpus.
    """
    rows = counts.orderBy("id").toPandas()
    n = rows["n"].to_numpy(np.float64)
    if len(n):
        total, room = 1 << SCALE, (1 << SCALE) - len(n)
        scaled = 1 + np.floor(n / n.sum() * room).astype(np.int64)
        scaled[n.argmax()] += total - scaled.sum()
        rows["n"] = scaled
    return counts.sparkSession.createDataFrame(list(zip(rows["id"].tolist(), rows["n"].tolist())), "id int, n long")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            some = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
            if len(some) > len(total):
                total = np.pad(total, (0, len(some) - len(total)))
            total[: len(some)] += some
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["id", "n"])


def write_tokens(df: DataFrame, path: str, tokenizer_json: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and store the ids at ``path``.

    Documents are stored in ascending order of the id column, a whole number.
    Null and empty texts hold only the end id, repeated rows stay, and an
    empty input gives an empty store.
    """
    spark = df.sparkSession
    file = spark.sparkContext.broadcast(tokenizer_json)
    end = int(end_id).to_bytes(4, "little")
    rows = df.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text_"))
    rows = rows.repartitionByRange("doc").sortWithinPartitions("doc").select(F.spark_partition_id().alias("shard"), "doc", "text_")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block, first = library_encoder(file.value), 0, 0, 0
        docs, held, size = [], [], 0
        for batch in batches:
            for shard, doc, text in zip(*batch.columns):
                shard, ids = shard.as_py(), encoder.encode(text.as_py())
                docs.append(doc.as_py())
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield _raw_block(shard, block, first, docs, held)
                    block, first = block + 1, first + size
                    docs, held, size = [], [], 0
        if held:
            yield _raw_block(shard, block, first, docs, held)

    encoded = settled(rows.mapInArrow(encode, f"{PLACE}, ids binary"), "token-ids")
    counts = encoded.select("ids").mapInArrow(_count_ids, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = scaled_frequencies(counts)
    table.coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(_arrays(table))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(*shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                ids = np.frombuffer(batch.column("ids")[i].as_buffer(), "<u4")
                lanes, sections, states, words = coder.encode(ids)
                coded = [[lanes], [sections.tolist()], [states.tobytes()], [words.tobytes()], [zlib.crc32(ids)]]
                kinds = [pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i, 1) for c in batch.columns[:6]), *map(pa.array, coded, kinds)],
                    [*batch.schema.names[:6], "lanes", "sections", "states", "words", "crc32"],
                )

    coded = encoded.mapInArrow(code, f"{PLACE}, lanes int, sections array<long>, states binary, words binary, crc32 long")
    coded.write.parquet(f"{path}/blocks")


def _raw_block(shard: int, block: int, first: int, docs: list, held: list[bytes]) -> pa.RecordBatch:
    lengths = [len(h) // 4 for h in held]
    row = {"shard": shard, "block": block, "first_id": first, "n_ids": sum(lengths), "doc_ids": docs, "lengths": lengths, "ids": b"".join(held)}
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.binary()]
    return pa.RecordBatch.from_pylist([row], pa.schema(list(zip(row, kinds))))


def _arrays(frequencies: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = frequencies.orderBy("id").toPandas()
    return rows["id"].to_numpy(np.int64), rows["n"].to_numpy(np.uint64)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store, each block by itself.

    One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` (with the end id) and ``ids`` (little-endian unsigned
    32-bit integers). A damaged block is an error.
    """
    shared = spark.sparkContext.broadcast(_arrays(spark.read.parquet(f"{path}/frequencies")))
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per shard, which is a partition of the writing job.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size")).orderBy("shard").collect()
    starts = dict(zip([s.shard for s in sizes], accumulate([s.size for s in sizes], initial=0)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(*shared.value)
        for batch in batches:
            for block in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                raw, lengths = coder.decode_block(block).tobytes(), np.array(block["lengths"], np.int64)
                ends = lengths.cumsum()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(starts[block["shard"]] + block["first_id"] + ends - lengths),
                        pa.array(lengths),
                        pa.array([raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
