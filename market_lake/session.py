"""Session settings the lake's results depend on, and scratch locations."""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job needs for correct results: UTC buckets and dates.
REQUIRED_CONF = {"spark.sql.session.timeZone": "UTC"}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; hour and day buckets, wire times
    and partition dates are all defined in UTC."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``
    (or the context's checkpoint directory), so files outlive a lost executor.
    Only a local session may leave both unset, and then gets a temporary
    folder: on a cluster each machine would write to a disk of its own.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        d = tempfile.mkdtemp(prefix="market-lake-")
        spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")
