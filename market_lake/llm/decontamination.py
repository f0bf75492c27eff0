"""Documents that contain benchmark items, exactly or with a few edits."""

from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest benchmark, in characters, that is sent to every task.
MOST_CHARACTERS = 64_000_000


def plain(text: str | None) -> str:
    """Lower case with single spaces, the form in which texts are compared."""
    return " ".join((text or "").lower().split())


class EditMatcher:
    """Finds items in texts within an edit budget per item.

    An item of budget k is split into k + 1 pieces. A passage with at most k
    edits leaves one piece intact, so looking up all pieces at once finds
    every candidate. Each is verified with Myers' bit-parallel edit distance.
    """

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.numbers = [number for number, _ in items]
        self.items, self.pieces = {}, ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int]]] = {}
        for item, (_, text) in enumerate(items):
            text = plain(text)
            if not text:
                continue
            budget = int(len(text) * edit_share)
            masks: dict[str, int] = {}
            for i, c in enumerate(text):
                masks[c] = masks.get(c, 0) | 1 << i
            self.items[item] = (len(text), budget, masks)
            size, longer = divmod(len(text), budget + 1)
            ends = list(accumulate(size + (i < longer) for i in range(budget + 1)))
            for start, end in zip([0, *ends], ends):
                found.setdefault(text[start:end], []).append((item, end))
        for piece, places in found.items():
            self.pieces.add_word(piece, places)
        if found:
            self.pieces.make_automaton()

    def distance(self, item: int, text: str) -> int:
        """Fewest edits that turn the item into some part of ``text``."""
        size, _, masks = self.items[item]
        up, down, every, top = (1 << size) - 1, 0, (1 << size) - 1, 1 << size - 1
        now = least = size
        for c in text:
            same = masks.get(c, 0)
            across = same | down
            diagonal = (((same & up) + up) ^ up) | same
            right, left = down | (every & ~(diagonal | up)), up & diagonal
            if right & top:
                now += 1
            elif left & top:
                now -= 1
            right, left = right << 1 & every, left << 1 & every
            up, down = left | (every & ~(across | right)), right & across
            least = min(least, now)
        return least

    def search(self, text: str | None) -> dict[int, int]:
        """Numbers of the items found in a text, with their distance."""
        text, out, tried = plain(text), {}, set()
        if not self.items or not text:
            return out
        for end, places in self.pieces.iter(text):
            for item, piece_end in places:
                size, budget, _ = self.items[item]
                start = end + 1 - piece_end
                # Starts in one stretch of the budget's length share a window.
                stretch = start // (budget + 1)
                if out.get(item) == 0 or (item, stretch) in tried:
                    continue
                tried.add((item, stretch))
                first = stretch * (budget + 1)
                found = self.distance(item, text[max(0, first - budget) : max(0, first + size + 2 * budget + 1)])
                if found <= budget:
                    out[item] = min(found, out.get(item, found))
        least: dict[int, int] = {}
        for item, found in out.items():
            number = self.numbers[item]
            least[number] = min(found, least.get(number, found))
        return least


def _shared_items(benchmark: DataFrame):
    """The benchmark's items, sent to every task after a check of their size."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MOST_CHARACTERS:
        raise ValueError(f"the benchmark has {size} characters; search it in parts of at most {MOST_CHARACTERS}")
    return benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])


def find_benchmark_items(
    df: DataFrame, benchmark: DataFrame, edit_share: float = 0.08, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Benchmark items that occur in the documents.

    Returns ``doc_id``, ``item_id`` and ``distance``, one row for each document
    and item that it contains with edits to at most ``edit_share`` of the
    item's characters. Case and the kind of white space don't matter. Null
    and empty texts and items match nothing; repeated rows each report.
    """
    shared = _shared_items(benchmark)
    rows = df.select(F.col(id_col), F.col(text_col).cast("string").alias("text_"))
    key = rows.schema[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = EditMatcher(shared.value, edit_share)
        for batch in batches:
            hits = [(i, item, d) for i, t in enumerate(batch.column(1)) for item, d in matcher.search(t.as_py()).items()]
            at, item, distance = (pa.array([h[c] for h in hits], pa.int64()) for c in range(3))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), item, distance], ["doc_id", "item_id", "distance"])

    return rows.mapInArrow(run, f"doc_id {key.dataType.simpleString()}, item_id long, distance long")


def drop_contaminated(df: DataFrame, benchmark: DataFrame, edit_share: float = 0.08, text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item. No row moves."""
    shared = _shared_items(benchmark)

    @F.pandas_udf("boolean")
    def clean(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = EditMatcher(shared.value, edit_share)
        for texts in series:
            yield pd.Series([not matcher.search(t) for t in texts], dtype=bool)

    return df.where(clean(F.col(text_col).cast("string")))
