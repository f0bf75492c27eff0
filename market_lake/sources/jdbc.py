"""Reading a dimension from a relational database over JDBC."""

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    column: str | None = "user_id",
    num_partitions: int = 8,
    lower: int | None = None,
    upper: int | None = None,
    driver: str | None = None,
) -> DataFrame:
    """Read ``table`` in parallel ranges of an integer ``column``.

    When no bounds are given they are read first with one small aggregate
    query the database answers from its index.  Spark splits
    ``[lower, upper]`` into ``num_partitions`` ranges; rows outside the range
    still land in the first or last partition, so the result is the whole
    table however it is split.  Credentials are connection properties only
    and never appear in the result.
    """
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    if column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props
        ).first()
        if bounds is None or bounds["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        lower, upper = int(bounds["lo"]), int(bounds["hi"])
    if upper <= lower:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper + 1,
        numPartitions=num_partitions, properties=props,
    )
