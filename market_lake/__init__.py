"""Market-data lake for one crypto asset, built on Spark DataFrames.

Raw trades and captured exchange ticker responses land as JSON files; they are
filed into a date-partitioned bronze table, cleaned into silver trades and
price ticks, and rolled up into hourly and daily gold tables by country and by
exchange.  Serving operators answer the report's questions (latest prices,
period figures, top countries) over gold snapshots.  Every operator is a
``DataFrame -> DataFrame`` function made of built-in Spark expressions, so the
same code runs in batch jobs and inside Structured Streaming micro-batches.
"""

__all__ = ["schemas"]
