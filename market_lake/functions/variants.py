"""Type tests and lenient value reads on parsed JSON (``VARIANT``) values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .json_text import to_price

_NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def at(v: Column, path: str) -> Column:
    """The value at a path as a variant; null when absent."""
    return F.try_variant_get(v, path, "variant")


def as_object(v: Column) -> Column:
    """The value as a map of its members when it is an object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The value as an array of its elements when it is an array, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    return F.coalesce(as_object(v).isNotNull(), F.lit(False))


def is_nonempty_object(v: Column) -> Column:
    return F.coalesce(F.size(as_object(v)) > 0, F.lit(False))


def is_nonempty_array(v: Column) -> Column:
    return F.coalesce(F.size(as_array(v)) > 0, F.lit(False))


def kind(v: Column) -> Column:
    """The JSON kind of a value, such as ``STRING``, ``BIGINT`` or ``OBJECT<...>``."""
    return F.schema_of_variant(v)


def as_text(v: Column) -> Column:
    """A string's value, or the JSON text of any other value."""
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def as_price(v: Column) -> Column:
    """A JSON number, or a string holding one (exponent, NaN, Infinity
    allowed), as a double; any other value is null."""
    k = kind(v)
    return (
        F.when(k == "STRING", to_price(F.try_variant_get(v, "$", "string")))
        .when(k.rlike(_NUMERIC_KINDS), F.try_variant_get(v, "$", "double"))
    )
