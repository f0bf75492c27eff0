"""Reading and writing whole tables.

Parquet is the default format; any other Spark format name (for example
``delta`` when its package is on the classpath) is passed straight through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A source table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def scan_table(
    spark: SparkSession, path: str, fmt: str = "parquet", optional: bool = False, schema: str | None = None
) -> DataFrame | None:
    """Read a table.  A missing ``optional`` table gives an empty DataFrame of
    ``schema`` when one is given, else ``None``; a missing required table is
    an error."""
    if optional and not _exists(spark, path):
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).load(path)


def write_table(df: DataFrame, root: str, name: str, fmt: str = "parquet", run_id: str | None = None,
                partition_by=()) -> str:
    """Replace table ``name`` under ``root`` and return where it was written.

    For Parquet the replacement is a new version ``<root>/<name>__<run id>``
    next to the earlier ones: nothing is deleted, and readers (``read_table``)
    switch to it only once its ``_SUCCESS`` marker exists, so they never see
    half a table.  Table formats with their own log (such as ``delta``) are
    overwritten in place, which their log keeps as a new version.
    """
    from .snapshots import new_run_id, snapshot_path

    if fmt == "parquet":
        path = snapshot_path(root, name, run_id or new_run_id())
        w = df.write.mode("errorifexists")
    else:
        path = f"{root.rstrip('/')}/{name}"
        w = df.write.format(fmt).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(path)
    return path


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", optional: bool = False,
               schema: str | None = None) -> DataFrame | None:
    """The current version of table ``name`` under ``root``.  A missing
    ``optional`` table gives an empty DataFrame of ``schema`` (or ``None``)."""
    from .snapshots import read_latest_snapshot

    if fmt == "parquet":
        return read_latest_snapshot(spark, root, name, optional=optional, schema=schema)
    return scan_table(spark, f"{root.rstrip('/')}/{name}", fmt, optional=optional, schema=schema)


def write_counted(df: DataFrame, root: str, name: str, fmt: str = "parquet", run_id: str | None = None) -> int:
    """Replace a table and return the number of rows written, counted while
    writing (an ``Observation``), without another pass over the input."""
    from pyspark.sql import Observation

    obs = Observation(name)
    write_table(df.observe(obs, F.count(F.lit(1)).alias("n")), root, name, fmt, run_id)
    return int(obs.get["n"])
