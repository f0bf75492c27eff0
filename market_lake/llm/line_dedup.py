"""Removal of lines that a site repeats on many of its pages."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import component_roots
from .simhash_dedup import sampled_bits_together, similar_pairs
from .storage import settled, unused


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _mark(line: Column) -> Column:
    """Identifies a line; white space around it doesn't count."""
    return F.xxhash64(F.trim(line))


def _fingerprints(texts: DataFrame) -> DataFrame:
    """``page`` and the SimHash ``fingerprint`` of its words, three at a time.

    ``texts`` has ``page`` and ``text``. A repeated page changes nothing, since
    a bit is set when it is in more than half of all the hashes.
    """
    words = F.split(F.lower(F.trim("text")), r"\s+")
    rows = texts.select("page", words.alias("w")).select("page", F.explode(F.arrays_zip("w", *(F.slice("w", i, F.size("w")) for i in (2, 3)))).alias("s"))
    hashes = rows.select("page", F.xxhash64("s.*").alias("h"))
    # Each sum counts two bits, one in either half of a long.
    pairs = [F.sum(F.shiftrightunsigned("h", b).bitwiseAND(F.lit(1 << 32 | 1))).alias(f"b{b}") for b in range(32)]
    sums = hashes.groupBy("page").agg(F.count("*").alias("n"), *pairs)
    counts = [F.col(f"b{b}").bitwiseAND(F.lit((1 << 32) - 1)) for b in range(32)] + [F.shiftrightunsigned(f"b{b}", 32) for b in range(32)]
    bits = [F.when(c * 2 > F.col("n"), F.lit((1 << b) - (1 << 64 if b == 63 else 0))).otherwise(F.lit(0)) for b, c in enumerate(counts)]
    return sums.select("page", reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def _page_groups(texts: DataFrame) -> DataFrame:
    """``page`` and ``group``, the same for near copies."""
    pages = settled(_fingerprints(texts), "page-fingerprints")
    prints = settled(pages.groupBy("fingerprint").agg(F.min("page").alias("node")), "distinct-page-fingerprints")
    roots = component_roots(similar_pairs(prints, together=sampled_bits_together(prints)))
    groups = prints.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("group"))
    return pages.join(groups, "fingerprint").select("page", "group")


def boilerplate_lines(df: DataFrame, host_col: str, text_col: str, max_ratio: float, min_pages: int) -> DataFrame:
    """``host`` and ``marks`` of the lines on at least ``max_ratio`` of the
    host's pages, and on ``min_pages`` at least. Near copies of a page count
    as one page that has the line.

    A page has few lines and each such line takes up a share of the host's
    pages, so a host has at most (lines per page / ratio) of them.
    """
    pages = df.select(F.col(host_col).alias("host"), F.col(text_col).cast("string").alias("text")).where("host is not null")
    totals = pages.groupBy("host").agg(F.greatest(F.lit(min_pages), F.count("*") * max_ratio).alias("least"))
    own = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda line: F.trim(line) != ""), _mark))
    counts = pages.select("host", F.explode(own).alias("mark")).groupBy("host", "mark").agg(F.count("*").alias("n"))
    often = counts.where(F.col("n") >= min_pages).join(totals, "host").where("n >= least")
    # Only pages with a line that is frequent enough are searched for copies.
    often = settled(often.groupBy("host").agg(F.first("least").alias("least"), F.collect_list("mark").alias("marks")), "frequent-lines")
    held = pages.join(often, "host").select("host", "text", F.xxhash64("text").alias("page"), F.array_intersect(own, "marks").alias("marks")).where(F.size("marks") > 0)
    places = held.select("host", "page", F.explode("marks").alias("mark")).distinct()
    spread = places.join(_page_groups(held.select("page", "text")), "page").select("host", "mark", "group").distinct().groupBy("host", "mark").agg(F.count("*").alias("n"))
    common = spread.join(often.select("host", "least"), "host").where("n >= least")
    return common.groupBy("host").agg(F.collect_list("mark").alias("marks"))


def drop_boilerplate_lines(
    df: DataFrame, host_col: str = "source", text_col: str = "text", max_ratio: float = 0.01, min_pages: int = 5, dropped_col: str | None = None
) -> DataFrame:
    """Remove from each text the lines on at least ``max_ratio`` of its
    host's pages. All rows and columns stay, in their order.

    A line counts once for each page, and once for all near copies of a page,
    so that articles which were copied often keep their own lines. Blank lines are never dropped, nor lines
    on fewer than ``min_pages`` pages, so small hosts keep their texts. A text
    of boilerplate alone becomes empty. Null texts, and texts whose host is
    null, stay as they are. ``dropped_col`` adds the number of lines dropped.
    """
    common = settled(boilerplate_lines(df, host_col, text_col, max_ratio, min_pages), "boilerplate")
    host, marks, left = unused(df, "boilerplate_host"), unused(df, "boilerplate_marks"), unused(df, "lines_left")
    # Small by its nature; Spark broadcasts it when its written size allows.
    joined = df.join(common.toDF(host, marks), F.col(host_col) == F.col(host), "left")
    kept = F.filter(_lines(F.col(text_col)), lambda line: (F.trim(line) == "") | ~F.array_contains(F.col(marks), _mark(line)))
    joined = joined.withColumn(left, F.when(F.col(marks).isNotNull(), kept))
    text = F.when(F.col(left).isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in df.columns]
    if dropped_col:
        columns.append(F.coalesce(F.size(_lines(F.col(text_col))) - F.size(left), F.lit(0)).alias(dropped_col))
    return joined.select(*columns)
