"""The JDBC reader's split into ranges, checked with a stand-in reader
(no database is started)."""

from market_lake.sources.jdbc import scan_jdbc


class _Row(dict):
    def __getitem__(self, k):
        return dict.__getitem__(self, k)


class _Frame:
    def __init__(self, row):
        self._row = row

    def first(self):
        return self._row


class _Reader:
    def __init__(self, bounds):
        self.calls = []
        self.bounds = bounds

    def jdbc(self, url, table, **kw):
        self.calls.append((url, table, kw))
        return _Frame(_Row(lo=self.bounds[0], hi=self.bounds[1])) if table.startswith("(SELECT") else "frame"


class _Spark:
    def __init__(self, bounds):
        self.read = _Reader(bounds)


def test_ranges_cover_the_whole_key_span():
    spark = _Spark((3, 40000))
    # Made-up connection settings for the test.
    out = scan_jdbc(spark, "jdbc:postgresql://db/lake", "users", user="reader", password="secret", num_partitions=16)
    assert out == "frame"
    (_, bounds_sql, bkw), (_, table, kw) = spark.read.calls
    assert "MIN(user_id)" in bounds_sql and "MAX(user_id)" in bounds_sql
    assert table == "users"
    assert (kw["column"], kw["lowerBound"], kw["upperBound"], kw["numPartitions"]) == ("user_id", 3, 40001, 16)
    assert kw["properties"] == {"user": "reader", "password": "secret"} == bkw["properties"]


def test_given_bounds_skip_the_bounds_query_and_empty_tables_read_whole():
    spark = _Spark((None, None))
    scan_jdbc(spark, "jdbc:x", "users", lower=1, upper=10, num_partitions=4)
    assert len(spark.read.calls) == 1 and spark.read.calls[0][2]["upperBound"] == 11
    spark = _Spark((None, None))
    scan_jdbc(spark, "jdbc:x", "users")
    assert [c[1] for c in spark.read.calls][-1] == "users" and "column" not in spark.read.calls[-1][2]
