"""JSON files laid out as in a plain landing or bronze folder tree."""

from pyspark.sql import DataFrame, SparkSession


def scan_json_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read every JSON-lines file under ``path`` (recursively) with a declared
    schema: no inference pass, and a field that does not fit its type is
    null.  Pretty-printed files need ``multiLine``; prefer the bronze table,
    which parses whole bodies."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)


def scan_json_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """The same scan with one schema inferred across all record kinds, for
    exploration; inference costs a pass over the sampled files."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("samplingRatio", str(sampling_ratio))
        .json(path)
    )
