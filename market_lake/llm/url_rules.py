"""Allow and block rules for URLs, tested by cascades of Bloom filters."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import settled

#: Largest filter, in bits, that is sent to every task.
MOST_BITS = 1 << 32
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class BloomFilter:
    bits: np.ndarray
    size: int
    hashes: int
    seed: int

    def positions(self, key: str) -> list[int]:
        h = xxhash.xxh64_intdigest(key, self.seed)
        return [(h + i * (h >> 32 | 1)) % self.size for i in range(self.hashes)]

    def __contains__(self, key: str) -> bool:
        return all(self.bits[p >> 3] >> (p & 7) & 1 for p in self.positions(key))


@dataclass
class Cascade:
    """Exact membership for every key of the universe it was built over.

    The first filter holds the listed keys. The second holds the others that
    pass the first, the third the listed ones that pass the second, and so on
    until nothing passes wrongly. The first filter that a key fails decides.
    """

    levels: list[BloomFilter]

    def __contains__(self, key: str) -> bool:
        for depth, level in enumerate(self.levels):
            if key not in level:
                return depth % 2 == 1
        return len(self.levels) % 2 == 1


def _filtered(keys: DataFrame, level: BloomFilter) -> DataFrame:
    """The keys that pass a filter."""
    shared = keys.sparkSession.sparkContext.broadcast(level)

    @F.pandas_udf("boolean")
    def passes(some: pd.Series) -> pd.Series:
        return pd.Series([k in shared.value for k in some], dtype=bool)

    return keys.where(passes("key"))


def build_filter(keys: DataFrame, count: int, false_share: float, seed: int) -> BloomFilter:
    """A filter over all ``count`` keys; tasks send set bytes, not keys."""
    size = max(64, math.ceil(-count * math.log(false_share) / math.log(2) ** 2))
    if size > MOST_BITS:
        raise ValueError(f"a filter of {size} bits is too large to send to every task; split the list by host")
    level = BloomFilter(np.zeros(size // 8 + 1, np.uint8), size, max(1, round(-math.log2(false_share))), seed)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.array([p for k in batch.column(0) for p in level.positions(k.as_py())], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 3), pa.array((1 << (at & 7)).astype(np.int16))], ["at", "bits"])

    marked = keys.select("key").mapInArrow(mark, "at long, bits short").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    rows = marked.toPandas()  # at most a row for each byte of the filter
    level.bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return level


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells ``listed`` keys from all others in ``universe``.

    Both have a column ``key``. Nulls are ignored, repeats don't matter, and
    listed keys need not occur in the universe.
    """
    inside = settled(listed.select("key").where("key is not null").distinct(), "listed-keys")
    outside = settled(universe.select("key").where("key is not null").distinct().join(inside, "key", "left_anti"), "other-keys")
    n, others, levels = inside.count(), outside.count(), []
    share = min(0.5, max(1e-6, n * math.sqrt(0.5) / max(1, others)))
    while n:
        levels.append(build_filter(inside, n, share, len(levels)))
        outside = settled(_filtered(outside, levels[-1]), "passing-keys")
        inside, outside, n, others, share = outside, inside, outside.count(), n, 0.5
    return Cascade(levels)


def split_url(df: DataFrame, url_col: str = "url") -> DataFrame:
    """``df`` with ``host`` (A-Z in lower case) and ``path``; both are empty
    for null URLs and those without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    return df.withColumns({"host": F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), "path": F.regexp_extract(url, pattern, 2)})


def rule_keys(host: str, path: str, lengths: Iterable[int]) -> list[str]:
    """Every rule that would fit a URL: its host or a domain above it, with
    the first characters of its path."""
    labels = host.split(".")
    paths = [path[:n] for n in lengths if n <= len(path)]
    return [".".join(labels[i:]) + p for i in range(len(labels)) for p in paths]


def judge_urls(df: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict on every URL by the longest rule that fits it.

    ``rules`` are (host, path, verdict). Returns the id column, ``host``,
    ``path``, ``rule`` (host and path of the rule, null when none fits) and
    ``verdict`` (``default`` when none fits). Repeated rows stay. Each
    verdict's rules form a cascade over all keys of the given URLs, so the
    answers are exact and no URL is joined with the rules.
    """
    spark = df.sparkSession
    urls = split_url(df.select(id_col, F.col(url_col).cast("string").alias("url")), "url").select(id_col, "host", "path")
    lengths = sorted({len(path) for _, path, _ in rules})

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {k for h, p in zip(*(c.to_pylist() for c in batch.columns)) for k in rule_keys(h, p, lengths)}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string())], ["key"])

    listed = spark.createDataFrame([(h + p, v) for h, p, v in rules], "key string, verdict string")
    universe = settled(urls.select("host", "path").mapInArrow(keys, "key string").unionByName(listed.select("key")).distinct(), "url-keys")
    verdicts = sorted({v for _, _, v in rules})
    cascades = spark.sparkContext.broadcast([(v, build_cascade(listed.where(F.col("verdict") == v), universe)) for v in verdicts])

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        out = []
        for host, path in zip(hosts, paths):
            fits = ((k, v) for k in sorted(rule_keys(host, path, lengths), key=len, reverse=True) for v, c in cascades.value if k in c)
            out.append(next(fits, (None, default)))
        return pd.DataFrame(out, columns=["rule", "verdict"])

    return urls.withColumn("judged", judge("host", "path")).select(id_col, "host", "path", "judged.rule", "judged.verdict")
