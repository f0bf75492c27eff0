"""Near-duplicate vectors by product quantisation."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import component_roots
from .storage import settled

#: Vectors, and numbers in them, that the quantisers are fitted on; every vector is indexed.
SAMPLE, SAMPLE_NUMBERS = 20_000, 5_000_000
#: The share of the sample that is compared with all vectors, to measure how
#: far a search must reach, and the links this must find to be relied on.
TESTED, LEAST_LINKS = 0.05, 100
#: How much farther than any tested link needed a search reaches.
MARGIN = 2.0
SUBSPACES, CODES = 8, 256
#: Vectors, and probes, that are compared at a time.
BLOCK = 8192


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([(part @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1) for part in np.array_split(x, len(x) // BLOCK + 1)])


def k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters, fewer when there are fewer vectors."""
    centres = x[np.random.default_rng(7).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = nearest(x, centres)
        total, n = np.zeros_like(centres), np.bincount(own, minlength=len(centres))
        np.add.at(total, own, x)
        centres[n > 0] = total[n > 0] / n[n > 0, None]
    return centres


def _side_by_side(centres: np.ndarray) -> np.ndarray:
    """An order of centres that keeps neighbours together: halves, split across
    the direction of most spread, each ordered in the same way."""
    if len(centres) < 3:
        return np.arange(len(centres))
    apart = centres - centres.mean(0)
    order = (apart @ apart[(apart**2).sum(1).argmax()]).argsort(kind="stable")
    return np.concatenate([half[_side_by_side(centres[half])] for half in np.array_split(order, 2)])


@dataclass
class Quantiser:
    """Coarse cells, and codes for what remains of a vector in its cell."""

    centres: np.ndarray
    books: list[np.ndarray]
    #: Which part of the exact reach is searched.
    share: float = 1.0

    @staticmethod
    def fit(x: np.ndarray, cells: int) -> "Quantiser":
        centres = k_means(x, cells)
        centres = centres[_side_by_side(centres)]
        rest = x - centres[nearest(x, centres)]
        return Quantiser(centres, [k_means(part, CODES) for part in np.array_split(rest, min(SUBSPACES, x.shape[1]), axis=1)])

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.books), axis=1)

    def index(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cell, codes and the distance between a vector and its coded form."""
        cells = nearest(x, self.centres)
        rest = self.parts(x - self.centres[cells])
        codes = np.array([nearest(p, b) for p, b in zip(rest, self.books)]).T.astype(np.uint8)
        error = sum(((p - b[codes[:, m]]) ** 2).sum(1) for m, (p, b) in enumerate(zip(rest, self.books)))
        return cells, codes, np.sqrt(error)

    def needs(self, x: np.ndarray, reach: float) -> np.ndarray:
        """The share of ``reach`` at which a search from each row comes to each cell.

        A vector of cell j is nearer to j's centre than to that of x's own
        cell i. Within ``reach`` of x, it can only be so if x lies no farther
        than that from the plane between the two centres. So no link needs
        more than 1.
        """
        far = (self.centres**2).sum(1) - 2 * x @ self.centres.T
        apart = np.sqrt(np.maximum(0, ((self.centres[:, None] - self.centres) ** 2).sum(2)))
        return (far - far.min(1)[:, None] - 1e-9) / (2 * reach * apart[far.argmin(1)] + 1e-300)

    def probes(self, x: np.ndarray, reach: float) -> np.ndarray:
        """Which cells are searched for vectors within ``reach`` of each row."""
        return self.needs(x, reach) <= self.share

    def distances(self, x: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distances from vectors to coded members of a cell, by table lookup."""
        total = np.zeros((len(x), len(codes)))
        for m, (part, book) in enumerate(zip(self.parts(x - self.centres[cell]), self.books)):
            table = (part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)
            total += table[:, codes[:, m]]
        return np.sqrt(np.maximum(0, total))


def _unit(vectors, width: int) -> np.ndarray:
    """Vectors of length one; short ones are filled up with zeros."""
    x = np.zeros((len(vectors), width))
    for row, v in zip(x, vectors):
        row[: len(v)] = v
    x /= np.abs(x).max(1, initial=1e-300)[:, None]
    return x / np.sqrt((x**2).sum(1))[:, None]


def compare(block: pd.DataFrame, quantiser: Quantiser, least: float) -> pd.DataFrame:
    """Links between the probes and the members of one block.

    Returns ``a``, ``b`` and ``links``: pairs that connect whatever the links
    connect, fewer than there are vectors, and the number of vectors linked to a.
    """
    width = quantiser.centres.shape[1]
    members, probes = (block[block["codes"].notna() == side] for side in (True, False))
    pairs, counts = [], np.zeros(len(probes), np.int64)
    if len(members) and len(probes):
        y, x = _unit(members["v"], width), _unit(probes["v"], width)
        codes = np.frombuffer(b"".join(members["codes"]), np.uint8).reshape(len(members), -1)
        node, copies, cell = (members[c].to_numpy(np.int64) for c in ("node", "copies", "cell"))
        own, error = probes["node"].to_numpy(), members["error"].to_numpy()
        root, reach = np.arange(len(members)), math.sqrt(2 - 2 * least)
        probed = quantiser.probes(x, reach)
        for c in np.unique(cell):
            here, rows = np.flatnonzero(cell == c), np.flatnonzero(probed[:, c])
            for some in np.array_split(rows, len(rows) // 256 + 1):
                near = quantiser.distances(x[some], c, codes[here]) <= error[here] + reach + 1e-6
                columns = here[near.any(0)]
                linked = x[some] @ y[columns].T >= least
                for i, row in zip(some[linked.any(1)], linked[linked.any(1)]):
                    found = columns[row]
                    found = found[node[found] != own[i]]
                    if len(found):
                        counts[i] += copies[found].sum()
                        first, *others = np.unique(root[found])
                        pairs.append((own[i], node[first]))
                        for other in others:
                            pairs.append((node[other], node[first]))
                            root[root == other] = first
        pairs += [(n, n) for n in own[counts > 0]]
        counts = counts[counts > 0]
    links = [0] * (len(pairs) - len(counts)) + counts.tolist() if pairs else []
    return pd.DataFrame({"a": [p[0] for p in pairs], "b": [p[1] for p in pairs], "links": links}, dtype="int64")


def _measured_share(nodes: DataFrame, quantiser: Quantiser, tested: np.ndarray, least: float) -> float:
    """The part of the exact reach that finds all links of ``tested`` vectors,
    with a margin; all of it if they have too few links to tell."""
    shared, reach = nodes.sparkSession.sparkContext.broadcast((quantiser, tested)), math.sqrt(2 - 2 * least)

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser, tested = shared.value
        needs = quantiser.needs(tested, reach)
        count, most = 0, 0.0
        for batch in batches:
            for part in (batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)):
                x = _unit(part.column(0).to_pylist(), tested.shape[1])
                cosine = x @ tested.T
                i, j = np.nonzero((cosine >= least) & (cosine < 1 - 1e-12))
                count += len(i)
                most = max(most, needs[j, nearest(x, quantiser.centres)[i]].max(initial=0))
        yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([float(most)])], ["count", "most"])

    found = nodes.select("v").mapInArrow(compare_all, "count long, most double").agg(F.sum("count").alias("count"), F.max("most").alias("most")).first()
    return min(1.0, found.most * MARGIN) if (found["count"] or 0) >= LEAST_LINKS else 1.0


def _links(nodes: DataFrame, count: int, width: int, least: float, exact: bool) -> DataFrame:
    """Links between ``count`` different vectors of one length, as ``compare`` gives them."""
    rows = nodes.orderBy(F.xxhash64("node"), "node").limit(min(SAMPLE, SAMPLE_NUMBERS // width + 1)).select("v").collect()
    sample = _unit([r.v for r in rows], width)
    tested, fitted = np.split(sample, [int(len(sample) * TESTED)])
    quantiser = Quantiser.fit(fitted, max(1, min(math.isqrt(count), len(fitted) // 20)))
    if not exact:
        quantiser.share = _measured_share(nodes, quantiser, tested, least)
    shared = nodes.sparkSession.sparkContext.broadcast(quantiser)

    # Neighbouring cells share a shard, so that most of what a vector probes lies in few of them.
    cells = len(quantiser.centres)
    shards = min(-(-count // BLOCK), cells)
    shard_of = np.arange(cells) * shards // cells
    starts = np.searchsorted(shard_of, np.arange(shards))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)):
                x = _unit(part.column("v").to_pylist(), width)
                cells, codes, errors = shared.value.index(x)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(shard_of[cells], pa.int32()), pa.array(cells, pa.int32()), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)],
                    [*part.schema.names, "shard", "cell", "codes", "error"],
                )
                # A vector goes once to each shard that holds a cell it probes.
                probed = np.logical_or.reduceat(shared.value.probes(x, math.sqrt(2 - 2 * least)), starts, axis=1)
                for shard in np.flatnonzero(probed.any(0)).tolist():
                    rows_ = part.take(pa.array(np.flatnonzero(probed[:, shard])))
                    n = rows_.num_rows
                    yield pa.RecordBatch.from_arrays(
                        [*rows_.columns, pa.array([shard] * n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.float64())],
                        [*part.schema.names, "shard", "cell", "codes", "error"],
                    )

    placed = settled(nodes.mapInArrow(place, "v array<double>, node long, copies long, shard int, cell int, codes binary, error double"), "cells")
    # A full shard is compared in blocks: each row goes to every block of the other side.
    member = F.col("codes").isNotNull()
    sizes = placed.groupBy("shard").agg(*(F.ceil(F.count_if(side) / BLOCK).cast("int").alias(n) for side, n in ((member, "ms"), (~member, "ps"))))
    own = F.pmod(F.xxhash64("node"), F.when(member, F.col("ms")).otherwise(F.col("ps"))).cast("int")
    others = F.sequence(F.lit(0), F.when(member, F.col("ps")).otherwise(F.col("ms")) - 1)
    dealt = placed.join(sizes, "shard").where("ms > 0 and ps > 0").withColumns({"own": own, "other": F.explode(others)})
    m, p = (F.when(member == side, F.col("own")).otherwise(F.col("other")) for side in (True, False))
    blocks = dealt.select("shard", m.alias("m"), p.alias("p"), "node", "copies", "v", "cell", "codes", "error")
    found = blocks.groupBy("shard", "m", "p").applyInPandas(lambda block: compare(block, shared.value, least), "a long, b long, links long")
    return settled(found, "vector-links")


def group_vectors(df: DataFrame, least: float = 0.9, exact: bool = False, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group them.

    One row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest number reachable through links,
    itself included) and ``kept`` (whether that is its own). Null, empty and
    zero vectors, those with null or non-finite components, and vectors of
    different lengths link with nothing.

    Equal vectors are searched once, and each length on its own. How many
    cells a vector probes is measured: some vectors are compared with all, and
    the search reaches somewhat farther than any of their links needs. With
    ``exact``, or where they have too few links to tell, it reaches every cell
    that may hold a link, which on spread-out vectors can be nearly all.
    Codes are skipped only when their distance bound rules a link out, and
    every link is confirmed by its exact cosine. Rows that share a number but
    not a vector share their links, too.
    """
    v = F.col(vector_col).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), F.when(sound, v).alias("v"))
    nodes = settled(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    # A vector that is alone in its length has nothing to link with.
    lengths = nodes.groupBy(F.size("v").alias("width")).count().where("count > 1").orderBy("width").collect()
    found = [_links(nodes.where(F.size("v") == width), count, width, least, exact) for width, count in lengths]
    found = reduce(DataFrame.unionByName, found, df.sparkSession.createDataFrame([], "a long, b long, links long"))

    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    roots = component_roots(found.select("a", "b"))
    groups = nodes.join(links, "node", "left").join(roots, "node", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id")
    )
    joined = rows.join(groups, "v", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
