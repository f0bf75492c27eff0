"""Choosing the snapshot folder a reader should load.

An export root holds, per table ``T``, run folders ``T__<stamp>`` and
optionally an unsuffixed folder ``T``.  A folder is complete when it holds at
least one data file (a ``.parquet`` path with no ``_``-prefixed segment, so
``_temporary`` output does not count) and a ``_SUCCESS`` marker directly in
it.  Readers take ``T`` when it is complete, else the complete run with the
greatest stamp; a caller may pin one stamp across tables so that all tables
of a report come from the same run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import EXPORTED_TABLES


def folder_stats(listing: DataFrame) -> DataFrame:
    """Per first-level folder of a listing (``path, size_bytes, ...``): its
    data file count and bytes, those of all its files, and whether it is complete."""
    segments = F.split(F.col("path"), "/")
    folder = segments[0]
    data = (
        F.col("path").endswith(".parquet")
        & ~F.exists(segments, lambda s: s.startswith("_"))
        & (F.size(segments) > 1)
    )
    marker = F.col("path") == F.concat(folder, F.lit("/_SUCCESS"))
    return (
        listing.groupBy(folder.alias("folder"))
        .agg(
            F.count_if(data).alias("data_files"),
            F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
            F.max(marker).alias("_has_marker"),
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
            F.max(F.size(segments) > 1).alias("is_folder"),
        )
        .withColumn("complete", (F.col("data_files") > 0) & F.col("_has_marker"))
        .drop("_has_marker")
    )


def choose_snapshots(
    listing: DataFrame, tables=EXPORTED_TABLES, pin_run: str | None = None, before: str | None = None
) -> DataFrame:
    """One row per table with a chosen folder: ``table_name, folder,
    run_stamp, data_files, data_bytes`` (``run_stamp`` null for ``T``).
    ``pin_run`` keeps only that stamp; ``before`` only runs stamped lower
    (the unsuffixed folder then never counts)."""
    stats = folder_stats(listing)
    base = F.col("folder").isin(list(tables))
    name = F.when(base, F.col("folder")).otherwise(F.substring_index(F.col("folder"), "__", 1))
    stamp = F.when(base, F.lit(None).cast("string")).otherwise(
        F.expr("substring(folder, length(substring_index(folder, '__', 1)) + 3)")
    )
    cands = (
        stats.withColumn("table_name", name)
        .withColumn("run_stamp", stamp)
        .where(F.col("table_name").isin(list(tables)) & F.col("complete"))
        .where(base | F.col("folder").contains("__"))
    )
    if pin_run is not None:
        cands = cands.where(F.col("run_stamp") == F.lit(pin_run))
    if before is not None:
        cands = cands.where(F.col("run_stamp") < F.lit(before))
    w = Window.partitionBy("table_name").orderBy(F.col("run_stamp").desc_nulls_first())
    return (
        cands.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("table_name", "folder", "run_stamp", "data_files", "data_bytes")
    )


def expired_snapshots(listing: DataFrame, keep: int = 2, tables=EXPORTED_TABLES) -> DataFrame:
    """Run folders with at least ``keep`` newer complete runs of their table,
    and what deleting them frees.

    The unsuffixed folder never expires, nor does an unfinished run that is
    newer than the runs kept.  So readers choose the same folders before and
    after the deletion, which is left to the storage's operator: delete each
    folder's ``_SUCCESS`` first, so that it never looks complete half-way.
    """
    name = F.substring_index(F.col("folder"), "__", 1)
    runs = (
        folder_stats(listing)
        .where(F.col("is_folder") & F.col("folder").contains("__") & name.isin(list(tables)))
        .withColumn("table_name", name)
        .withColumn("run_stamp", F.expr("substring(folder, length(table_name) + 3)"))
    )
    newer = Window.partitionBy("table_name").orderBy(F.col("run_stamp").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        runs.withColumn("newer", F.count_if("complete").over(newer))
        .where(F.col("newer") >= keep)
        .select("table_name", "folder", "run_stamp", "files", "bytes")
    )
