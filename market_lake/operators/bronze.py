"""Landing to bronze: which landing files are ingested, and where they go.

A landing listing has one row per file: ``source_file`` (the name relative to
the landing folder), ``body`` (the whole text) and ``file_mtime``.  A file is
*scanned* when it sits directly in the folder and its name matches the ingest
pattern; rows equal in all columns are one file, while a reused name with
another modification time is another file.  A scanned file is ``moved`` when
its body is exactly one JSON value and ``skipped`` otherwise; rejects are
kept once in bronze as ``skipped`` instead of blocking later passes.  Moved
files are dated by the payload's ``event_ts`` when it reads as an ISO time,
else by the file time.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json_text import is_single_json_value, json_string_field
from ..functions.times import date_parts, parse_iso_ts

DEFAULT_PATTERN = "xlm_*.json"
FILE_KEY = ("source_file", "file_mtime", "body")
BRONZE_COLUMNS = ("source_file", "body", "file_mtime", "status", "year", "month", "day")
PARTITION_COLUMNS = ("status", "year", "month", "day")


def glob_to_regex(pattern: str) -> str:
    """A case-sensitive regular expression for a file-name glob (``*`` any
    text, ``?`` one character)."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "(?s)^" + "".join(out) + "(?!.)"


def is_scanned(pattern: str = DEFAULT_PATTERN) -> Column:
    """Whether a file sits directly in landing and its name matches ``pattern``."""
    name = F.col("source_file")
    return ~name.contains("/") & name.rlike(glob_to_regex(pattern))


def scan_landing(listing: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Top-level files whose name matches ``pattern``, each file once."""
    return listing.select("source_file", "body", "file_mtime").where(is_scanned(pattern)).dropDuplicates()


def classify_landing(files: DataFrame) -> DataFrame:
    """Add ``status``: ``moved`` for a body holding exactly one JSON value
    (no NaN or Infinity literal, no repeated key, no byte-order mark;
    surrounding white space allowed), else ``skipped``."""
    return files.withColumn(
        "status", F.when(is_single_json_value(F.col("body")), F.lit("moved")).otherwise(F.lit("skipped"))
    )


def assign_partition(files: DataFrame) -> DataFrame:
    """Add ``event_utc`` (the payload's ISO ``event_ts`` string, in UTC),
    ``from_payload`` and the zero-padded ``year``/``month``/``day`` of
    ``event_utc``, falling back to the file time."""
    event = parse_iso_ts(json_string_field(F.col("body"), "event_ts"))
    dated = files.withColumn("event_utc", event)
    y, m, d = date_parts(F.coalesce(F.col("event_utc"), F.col("file_mtime")))
    return (
        dated.withColumn("from_payload", F.col("event_utc").isNotNull())
        .withColumn("year", y)
        .withColumn("month", m)
        .withColumn("day", d)
    )


def file_outcomes(files: DataFrame, keep=()) -> DataFrame:
    """Scanned files with status and bronze date parts (null when skipped);
    ``keep`` names extra input columns to carry along."""
    classified = assign_partition(classify_landing(files))
    moved = F.col("status") == "moved"
    return classified.select(
        *keep,
        "source_file",
        "body",
        "file_mtime",
        "status",
        *[F.when(moved, F.col(c)).alias(c) for c in ("year", "month", "day")],
    )


def target_path(df: DataFrame) -> DataFrame:
    """Add ``target``: the bronze location ``year=/month=/day=/<name>``."""
    return df.withColumn(
        "target",
        F.format_string("year=%s/month=%s/day=%s/%s", "year", "month", "day", "source_file"),
    )


def plan_ingest(files: DataFrame) -> DataFrame:
    """Dry run: each file that would be moved and its bronze location."""
    moved = file_outcomes(files).where(F.col("status") == "moved")
    return target_path(moved).select("source_file", "file_mtime", "target")


def limit_batch(files: DataFrame, max_files: int) -> DataFrame:
    """The first ``max_files`` files in name order (then time, then body),
    numbered from 1.  Spark takes a top-k per task before one final merge."""
    order = [F.col("source_file").asc(), F.col("file_mtime").asc(), F.col("body").asc()]
    first = files.orderBy(*order).limit(max_files)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *files.columns)


def ingest_summary(outcomes: DataFrame) -> DataFrame:
    """Counters of one pass: files scanned, moved and skipped."""
    return outcomes.agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if(F.col("status") == "moved").alias("moved"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    )


def not_yet_ingested(files: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """Drop files already in bronze: same name, time and body."""
    if bronze is None:
        return files
    return files.join(bronze.select(*FILE_KEY), on=list(FILE_KEY), how="left_anti")


def left_in_landing(listing: DataFrame, bronze: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The files that must stay in landing: all but those that bronze holds
    as ``moved``.  ``scanned`` tells rejected files from foreign ones."""
    files = listing.select("source_file", "body", "file_mtime").dropDuplicates()
    left = not_yet_ingested(files, bronze.where(F.col("status") == "moved"))
    return left.select("source_file", "body", "file_mtime", is_scanned(pattern).alias("scanned"))
