"""The gold trade rollups as views for SQL users."""

from pyspark.sql import DataFrame, SparkSession

from ..operators import gold


def register_gold_views(spark: SparkSession, silver_tx: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Register the hourly, daily and per-country rollups of silver trades as
    temporary views; the names lead to the views."""
    rollups = {
        "gold_xlm_hourly": gold.trades_hourly(silver_tx),
        "gold_xlm_daily": gold.trades_daily(silver_tx),
        "gold_xlm_by_country_daily": gold.trades_by_country_daily(silver_tx, users),
    }
    for name, rollup in rollups.items():
        rollup.createOrReplaceTempView(name)
    return {name: spark.table(name) for name in rollups}
