"""JSON access over raw text, as Spark column expressions.

Raw payloads are kept as text so nothing is lost: object keys stay in
document order (which decides the Kraken ticker) and strings stay unquoted
by ``get_json_object``.  ``json_object_keys`` and ``json_array_length`` return
null for any other JSON kind, which gives cheap type tests without building
a full value per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string holding a number: optional sign, decimal or exponent form, NaN or
# Infinity in any case, surrounding white space allowed.
_NUMBER_TEXT_RE = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_single_json_value(c) -> Column:
    """True when the text is exactly one JSON value of any kind.

    ``try_parse_json`` rejects malformed text, repeated keys and bare
    ``NaN``/``Infinity`` but tolerates trailing text; wrapping the text in an
    array and counting its elements rejects the trailing text and a second
    value.  An element put after it must count too, or else the text closed
    the array itself.  Surrounding white space is allowed; a byte-order mark
    and bytes that aren't UTF-8 are not.
    """
    s = _col(c)
    return F.coalesce(
        F.try_parse_json(s).isNotNull()
        & F.is_valid_utf8(s)
        & (F.json_array_length(F.concat(F.lit("["), s, F.lit("]"))) == 1)
        & (F.json_array_length(F.concat(F.lit("["), s, F.lit(",0]"))) == 2),
        F.lit(False),
    )


def is_json_object(c) -> Column:
    """True when the text is a JSON object (possibly empty)."""
    return F.json_object_keys(_col(c)).isNotNull()


def object_size(c) -> Column:
    """Number of keys of a JSON object; null for other kinds."""
    return F.size(F.json_object_keys(_col(c)))


def array_size(c) -> Column:
    """Number of elements of a JSON array; null for other kinds."""
    return F.json_array_length(_col(c))


def json_at(c, path: str) -> Column:
    """Text at a JSON path: strings unquoted, other values as JSON text."""
    return F.get_json_object(_col(c), path)


def first_key(c) -> Column:
    """First key of a JSON object in document order; null when none."""
    return F.get(F.json_object_keys(_col(c)), 0)


def value_of_key(c, key: Column) -> Column:
    """Text of the value stored under ``key`` in a JSON object."""
    return F.from_json(_col(c), "map<string,string>")[key]


def to_price(text) -> Column:
    """Lenient number reading: a JSON number or a string holding one, with
    exponent, NaN and Infinity allowed; anything else is null."""
    t = _col(text)
    return F.when(t.rlike(_NUMBER_TEXT_RE), t.try_cast("double"))


def json_string_field(body, name: str) -> Column:
    """A top-level field of a JSON object when it holds a JSON string, else
    null (numbers, booleans and nested values do not count)."""
    v = F.try_parse_json(_col(body))
    field = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def canonical_label(c) -> Column:
    """Trim and lower-case a configured label such as an exchange name."""
    return F.lower(F.trim(_col(c)))
