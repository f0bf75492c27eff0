"""Upserting the user dimension.

A batch of updates is checked before it touches the dimension: rows without
a user id or a country are rejected, exact repeats count once, and a user id
that still carries two or more different countries is rejected as a whole
(there is no order in a batch to pick a winner).  Accepted updates replace
the country of existing users and insert new ones; every other user keeps
its row.  Applying the same batch twice gives the same table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_updates(updates: DataFrame, key: str = "user_id", value: str = "country_code") -> tuple[DataFrame, DataFrame]:
    """Split a batch into accepted updates (one row per key) and rejected
    rows with a ``reason``."""
    nulls = updates.where(F.col(key).isNull() | F.col(value).isNull()).withColumn(
        "reason", F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit("null_value"))
    )
    distinct = updates.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value).dropDuplicates()
    per_key = distinct.groupBy(key).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    accepted = per_key.where(F.col("_lo") == F.col("_hi")).select(key, F.col("_lo").alias(value))
    conflicting = (
        distinct.join(per_key.where(F.col("_lo") != F.col("_hi")).select(key), key, "left_semi")
        .withColumn("reason", F.lit("conflicting_values"))
    )
    rejected = nulls.select(key, value, "reason").unionByName(conflicting)
    return accepted, rejected


def upsert_dimension(current: DataFrame, accepted: DataFrame, key: str = "user_id") -> DataFrame:
    """The dimension after applying accepted updates: rows without an update
    are kept, the rest come from the updates.  The batch is small next to
    the dimension, so Spark can broadcast it into the anti-join (when its
    size is known to be small) instead of shuffling the dimension."""
    kept = current.join(accepted.select(key), key, "left_anti")
    return kept.unionByName(accepted.select(*current.columns))
