"""Timestamp parsing, formatting and bucketing as Spark column expressions.

Two parsers exist on purpose.  The wire parser is strict: silver accepts only
the producers' own format.  The ISO parser is lenient: bronze dating and the
report accept any ISO-8601 date or date-time.  Both return null instead of
failing, so one bad record never stops a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Producers' wire format: milliseconds and a ``Z`` (or numeric) zone.
WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

#: Run stamps and file stamps: sortable, microseconds, UTC.
COMPACT_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS'Z'"

# Strict wire form: date, 'T', time with 1-3 fraction digits, then Z, +hh or +hhmm.
_WIRE_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,3}(Z|[+-]\d{2}(\d{2})?)\z"

# Lenient ISO form; groups: 1 date, 2 hour, 3 minute, 4 second, 5 fraction, 6 zone.
_ISO_RE = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wire_ts(c) -> Column:
    """Parse the strict wire format; anything else, including surrounding
    spaces, six fraction digits or a ``+hh:mm`` zone, gives null."""
    s = _col(c)
    return F.when(s.rlike(_WIRE_RE), F.try_to_timestamp(s, F.lit(WIRE_FORMAT)))


def parse_iso_ts(c) -> Column:
    """Parse an ISO-8601 date or date-time leniently; a missing zone means UTC.

    Accepted: ``YYYY-MM-DD`` optionally followed by ``T`` or one space and
    ``hh:mm``, ``hh:mm:ss`` or ``hh:mm:ss.f`` (1-6 digits), then optionally
    ``Z``, ``+hh``, ``+hhmm`` or ``+hh:mm``.  The parts are rewritten into one
    canonical form before the cast, so every accepted spelling goes through the
    same calendar check and impossible dates give null.
    """
    s = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _ISO_RE, i)

    def or_default(x: Column, d: str) -> Column:
        return F.when(x == "", F.lit(d)).otherwise(x)

    zone = part(6)
    zone = (
        F.when(zone.isin("", "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    canonical = F.concat(
        part(1),
        F.lit("T"),
        or_default(part(2), "00"),
        F.lit(":"),
        or_default(part(3), "00"),
        F.lit(":"),
        or_default(part(4), "00"),
        F.lit("."),
        F.rpad(part(5), 6, "0"),
        zone,
    )
    return F.when(s.rlike(_ISO_RE), canonical.try_cast("timestamp"))


def format_wire_ts(c) -> Column:
    """Write a timestamp in the wire format, UTC, cut to milliseconds, ``Z``."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def compact_ts(c) -> Column:
    """Sortable microsecond stamp used in file names and run ids."""
    return F.date_format(_col(c), COMPACT_FORMAT)


def bucket(c, grain: str) -> Column:
    """Truncate a timestamp to the UTC ``hour`` or ``day``."""
    if grain not in ("hour", "day"):
        raise ValueError(f"grain must be 'hour' or 'day', not {grain!r}")
    return F.date_trunc(grain, _col(c))


def date_parts(c) -> tuple[Column, Column, Column]:
    """Zero-padded ``year``, ``month`` and ``day`` strings of a UTC timestamp."""
    ts = _col(c)
    return (
        F.date_format(ts, "yyyy"),
        F.date_format(ts, "MM"),
        F.date_format(ts, "dd"),
    )


def day_start(d) -> Column:
    """Midnight UTC of a date or a ``YYYY-MM-DD`` string, as a timestamp."""
    return F.to_timestamp(F.to_date(F.lit(d) if isinstance(d, str) else d))
