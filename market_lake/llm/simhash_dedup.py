"""Near-duplicate documents by SimHash fingerprints."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import component_roots
from .storage import settled, unused

SEED = 42
#: Numbers of partitions that the 64 bits may be split into.
PARTITION_COUNTS = (2, 3, 4)
#: Shingles hashed at a time.
SLICE = 1 << 18


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of a text's word shingles: a bit is set when it is set in more
    than half the shingles' hashes. A text without words gives zero."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    total, ones = max(1, len(words) - width + 1), np.zeros(64, np.int64)
    for at in range(0, total, SLICE):
        some = words[at : at + SLICE + width - 1]
        shingles = zip(*(some[i:] for i in range(width))) if len(some) >= width else [some]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        for part in np.array_split(hashes, len(hashes) // 4096 + 1):
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total).view("<i8")[0])


def fingerprints(df: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row, and
    ``row`` between them when ``row_col`` names a row key."""
    keys = {"doc_id": id_col} | ({"row": row_col} if row_col else {})
    rows = df.select(*(F.col(c).cast("long").alias(k) for k, c in keys.items()), F.col(text_col).cast("string").alias("text_"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), width) for t in batch.column(len(keys))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints, pa.int64())], [*keys, "fingerprint"])

    return rows.mapInArrow(run, ", ".join(f"{c} long" for c in [*keys, "fingerprint"]))


def _bit_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often bits i and j are set together, for i <= j, and the rows at i = j = 64."""
    both = np.zeros((65, 65), np.int64)
    for batch in batches:
        bits = np.unpackbits(np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False), "<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for part in np.array_split(bits, len(bits) // 100_000 + 1):
            x = np.pad(part, ((0, 0), (0, 1)), constant_values=1).astype(np.float64)
            both += (x.T @ x).astype(np.int64)
    i, j = np.triu_indices(65)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(both[i, j])], ["i", "j", "n"])


def correlated_groups(together: np.ndarray, groups: int) -> list[list[int]]:
    """Split the 64 bits into groups of nearly equal size, each bit joining
    those it is most correlated with."""
    n = max(1, together[64, 64])
    p = together[64, :64] / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    alike = np.abs((together[:64, :64] / n - np.outer(p, p)) / np.outer(spread, spread))
    left, out = set(range(64)), []
    for size in (64 // groups + (g < 64 % groups) for g in range(groups)):
        group = [max(left, key=lambda b: (alike[b, list(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (alike[b, group].sum(), -b)))
            left.remove(group[-1])
        out.append(sorted(group))
    return out


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds of least total cost, one per partition.

    ``costs[i][t]`` is partition i's cost at threshold t. Two fingerprints
    within ``distance`` differ in at most t bits in some partition when the
    thresholds add up to distance - partitions + 1, where -1 means that a
    partition isn't probed.
    """
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (paid, chosen) in best.items():
            for t in range(-1, len(cost)):
                new = (paid + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                if total + t not in step or new < step[total + t]:
                    step[total + t] = new
        best = step
    return best[distance - len(costs) + 1]


def _key(group: list[int], value=None):
    """The bits of a group, as a number that other groups' bits don't touch."""
    mask = sum(1 << b for b in group)
    return (F.col("fingerprint") if value is None else value).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _bit(b: int) -> int:
    return (1 << b) - (1 << 64 if b == 63 else 0)


def bits_together(prints: DataFrame) -> np.ndarray:
    """How often each two bits are set together, with the rows at [64, 64]."""
    together = np.zeros((65, 65))
    for i, j, n in prints.select("fingerprint").mapInArrow(_bit_sums, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        together[i, j] = together[j, i] = n  # 2,145 rows at any size
    return together


def sampled_bits_together(prints: DataFrame, size: int = 20_000) -> np.ndarray:
    """The same, estimated from a sample and without Python on the executors."""
    some = pa.array([r.fingerprint for r in prints.select("fingerprint").limit(size).collect()], pa.int64())
    together = np.zeros((65, 65))
    for batch in _bit_sums([pa.RecordBatch.from_arrays([some], ["fingerprint"])]):
        i, j, n = (c.to_numpy() for c in batch.columns)
        together[i, j] = together[j, i] = n
    return together * (prints.count() / max(1, len(some)))


def choose_probes(prints: DataFrame, distance: int, together: np.ndarray) -> list[tuple[list[int], int]]:
    """The partitions to probe and their thresholds, at the least estimated
    number of probes and candidates over all fingerprints."""
    rows = max(1.0, together[64, 64])
    splits = [correlated_groups(together, m) for m in PARTITION_COUNTS]
    parts = [g for groups in splits for g in groups]
    keys = F.posexplode(F.array(*[_key(g) for g in parts])).alias("part", "key")
    equal = prints.select(keys).groupBy("part", "key").count().groupBy("part").agg(F.sum(F.col("count").cast("double") ** 2)).collect()
    pairs = dict(map(tuple, equal))
    p = together[64, :64] / rows
    flips = 2 * p * (1 - p) / np.maximum(1 - 2 * p * (1 - p), 0.5)  # odds that two fingerprints differ in a bit
    best = None
    at = 0
    for groups in splits:
        costs = []
        for g in groups:
            same = pairs.get(at, 0.0)
            costs.append([2 * rows + same, (2 + len(g)) * rows + same * (1 + flips[g].sum())])
            at += 1
        if distance <= 2 * len(groups) - 1:
            cost, thresholds = allocate(costs, distance)
            if best is None or cost < best[0]:
                best = cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    if best is None:
        raise ValueError(f"a distance of {distance} bits needs more partitions")
    return best[1]


def similar_pairs(prints: DataFrame, distance: int = 3, together: np.ndarray | None = None) -> DataFrame:
    """All pairs of different fingerprints with at most ``distance`` differing bits.

    ``prints`` has ``node`` and ``fingerprint``, each fingerprint once. A
    fingerprint has few neighbours within the distance, whatever the number
    of documents, so the pairs don't grow with the size of a group of copies.
    ``together`` has the counts of ``bits_together``. They decide how pairs are
    looked for, not which are found, so estimates do.
    """
    together = bits_together(prints) if together is None else together
    probes, index = [], []
    for part, (group, threshold) in enumerate(choose_probes(prints, distance, together)):
        key = _key(group)
        index.append(F.struct(F.lit(part).alias("part"), key.alias("key")))
        near = [key, *(key.bitwiseXOR(F.lit(_bit(b))) for b in group)] if threshold else [key]
        probes += [F.struct(F.lit(part).alias("part"), k.alias("key")) for k in near]
    left = prints.select(F.col("node").alias("a"), F.col("fingerprint").alias("fa"), F.inline(F.array(*probes)))
    right = prints.select(F.col("node").alias("b"), F.col("fingerprint").alias("fb"), F.inline(F.array(*index)))
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= distance
    return left.join(right, ["part", "key"]).where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def group_documents(df: DataFrame, width: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked at ``distance`` bits or fewer.

    Returns per row ``doc_id``, ``fingerprint`` (a long) and ``component_id``,
    the smallest number reachable through links. Texts of fewer words than a
    shingle are one shingle; null, empty and blank texts have fingerprint zero
    and are linked like any other. Repeated rows stay.
    """
    docs = settled(fingerprints(df, width, id_col, text_col), "fingerprints")
    # Copies share a fingerprint: from here on each stands for all of them.
    prints = settled(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = component_roots(similar_pairs(prints, distance))
    groups = prints.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return docs.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, width: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group, that with the smallest number.

    Nulls come last, and of rows with the same number one stays.
    """
    row = unused(df, "row_key")
    numbered = settled(df.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    docs = settled(fingerprints(numbered, width, id_col, text_col, row), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    prints = settled(docs.groupBy("fingerprint").agg(F.min("row").alias("node"), first), "distinct-fingerprints")
    roots = component_roots(similar_pairs(prints, distance))
    groups = prints.join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("group")).agg(F.min("first").alias("first"))
    # The rows that stay grow with the corpus, so they are never broadcast.
    return numbered.join(groups.select(F.col("first.row").alias(row)).hint("merge"), row, "left_semi").drop(row)
