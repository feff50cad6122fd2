"""UTC date arithmetic and ISO-8601 parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    nullif,
    nvl,
    overlay,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    when,
)

SECONDS_PER_DAY = 86_400

_ISO_LOCAL = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
# Also matches the less common formats: no separators, or a decimal comma.
_ISO_ANY = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    + _ISO_OFFSET
    + r"?\z"
)
_SECONDS_POSITION = len("2025-03-03T10:00") + 1


def epoch_day_sql(timestamp: str) -> str:
    """Return SQL for the number of whole UTC days from 1970-01-01 to a timestamp."""
    return f"int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}))"


def utc_date_sql(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp, for use in table layouts."""
    return f"date_from_unix_date({epoch_day_sql(timestamp)})"


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(utc_date_sql(timestamp))


def utc_week(timestamp: str) -> Column:
    """Return the Monday that starts a timestamp's UTC week. Epoch day 0 was a Thursday."""
    epoch_day = epoch_day_sql(timestamp)
    return expr(f"date_from_unix_date({epoch_day} - pmod({epoch_day} + 3, 7))")


def period_start(timestamp: str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains a timestamp."""
    epoch_seconds = f"unix_seconds({timestamp})"
    return expr(
        f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {seconds}))"
    )


def format_iso(timestamp: str) -> Column:
    """An instant as ``2025-03-03T10:00:00+00:00``, with six fraction digits unless all are 0."""
    utc_text = expr(
        f"string(timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01'))"
    )
    width = when(utc_text.contains("."), 26).otherwise(19)
    padded = rpad(utc_text, width, "0")
    return concat(replace(padded, lit(" "), lit("T")), lit("+00:00"))


def _normalise_iso(text: Column) -> Column:
    """Convert any accepted format to extended ISO-8601 with seconds and an offset or ``Z``."""
    local = regexp_replace(text, _ISO_ANY, "$1-$2-$3T$4:$5:$6.$7")
    offset = nullif(regexp_extract(text, _ISO_ANY, 8), lit(""))
    return concat(
        replace(local, lit(":."), lit(":00.")), lit("0"), nvl(offset, lit("Z"))
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    The patterns reject inputs that a plain cast would accept, such as a bare year or a zone name.
    """
    has_seconds = text.substr(_SECONDS_POSITION, 1) == ":"
    with_seconds = when(has_seconds, text).otherwise(
        overlay(text, lit(":00"), _SECONDS_POSITION, 0)
    )
    return (
        when(text.rlike(_ISO_LOCAL + _ISO_OFFSET + r"\z"), with_seconds)
        .when(text.rlike(_ISO_LOCAL + r"\z"), concat(with_seconds, lit("Z")))
        .when(text.rlike(_ISO_ANY), _normalise_iso(text))
        .try_cast("timestamp")
    )
