"""Run-stamped Parquet snapshots: export, list and load."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def new_run_id(now: dt.datetime | None = None) -> str:
    """A sortable run stamp ``yyyyMMdd'T'HHmmssSSSSSS'Z'`` in UTC."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def snapshot_path(root: str, table: str, run_id: str | None = None) -> str:
    return f"{root.rstrip('/')}/{table}" + (f"__{run_id}" if run_id else "")


def write_snapshot(df: DataFrame, root: str, table: str, run_id: str) -> str:
    """Export ``df`` as ``<root>/<table>__<run_id>``.  The write fails rather
    than touch an existing folder, so earlier runs stay as they are; the
    commit protocol writes ``_SUCCESS`` only after every data file."""
    path = snapshot_path(root, table, run_id)
    df.write.mode("errorifexists").parquet(path)
    return path


def list_export_root(spark: SparkSession, root: str, tables=None) -> DataFrame:
    """List an export root as ``path, size_bytes, modified_at`` rows with
    paths relative to the root.  Only file metadata is read (through the
    Hadoop file system, as Spark's own file index does).  With ``tables``,
    only their folders (``T`` and ``T__*``) are walked, so other tables and
    writes in progress elsewhere under the root are never listed."""
    sc = spark.sparkContext
    jvm = sc._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(sc._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(base).toString().rstrip("/") + "/"
    rows = []
    if fs.exists(base):
        for top in fs.listStatus(base):
            name = top.getPath().getName()
            if tables is not None and not any(name == t or name.startswith(t + "__") for t in tables):
                continue
            if not top.isDirectory():
                rows.append((name, int(top.getLen()), _mtime(top)))
                continue
            it = fs.listFiles(top.getPath(), True)
            while it.hasNext():
                st = it.next()
                full = st.getPath().toString()
                rows.append((full[len(prefix):] if full.startswith(prefix) else full, int(st.getLen()), _mtime(st)))
    return spark.createDataFrame(rows, schemas.LISTING_DDL)


def newest_complete(spark: SparkSession, root: str, table: str, pin_run: str | None = None, before: str | None = None) -> str | None:
    """The folder ``choose_snapshots`` would choose for one table.  Folder
    names are listed once and opened from the preferred one on, up to the
    first complete one, so earlier runs cost nothing."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    base = hadoop.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()]
    runs = {n: n[len(table) + 2 :] for n in names if n.startswith(f"{table}__")}
    wanted = [n for n in runs if (pin_run is None or runs[n] == pin_run) and (before is None or runs[n] < before)]
    own = [table] if table in names and pin_run is None and before is None else []
    for name in own + sorted(wanted, reverse=True):
        folder = hadoop.Path(base, name)
        if not fs.exists(hadoop.Path(folder, "_SUCCESS")):
            continue
        top = len(fs.makeQualified(folder).toString()) + 1
        files = fs.listFiles(folder, True)
        while files.hasNext():
            inside = files.next().getPath().toString()[top:]
            if inside.endswith(".parquet") and not any(part.startswith("_") for part in inside.split("/")):
                return name
    return None


def _mtime(status) -> dt.datetime:
    return dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)


def read_latest_snapshot(
    spark: SparkSession, root: str, table: str, optional: bool = False, pin_run: str | None = None,
    schema: str | None = None, before: str | None = None,
) -> DataFrame | None:
    """Load the folder a reader should use for ``table`` (see
    ``choose_snapshots``).  No complete folder is an error unless
    ``optional``, which gives an empty DataFrame of ``schema`` (or ``None``)."""
    chosen = newest_complete(spark, root, table, pin_run, before)
    if chosen is None:
        if not optional:
            raise FileNotFoundError(f"no complete snapshot of {table} under {root}")
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(f"{root.rstrip('/')}/{chosen}")
