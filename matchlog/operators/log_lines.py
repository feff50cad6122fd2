"""Format events as human-readable log lines."""

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnan,
    lit,
    regexp_replace,
    when,
)

from matchlog.functions.clock import format_iso
from matchlog.functions.game import NULL_TEXT, spelled
from matchlog.functions.rounding import to_hundredths

# The log line template; placeholders are event column names.
LINE_FORMAT = (
    "{timestamp} | {event_type} | match_id={match_id} | hero={hero_name} | player={player_name}"
    " | team={team} | kills={kills} | deaths={deaths} | assists={assists} | kda={kda}"
    " | gpm={gpm} | xpm={xpm} | result={result} | duration={duration}s"
)

# At or above this magnitude, casting a double to string uses scientific notation.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7


def _format_kda() -> Column:
    """Format KDA to two decimals, dropping one trailing zero: ``7.0``, ``7.5``, ``2.33``."""
    kda = col("kda")
    rounded = to_hundredths("kda") / 100 + 0.0
    return (
        when(F.abs(rounded) < _SCIENTIFIC_NOTATION_THRESHOLD, rounded.cast("string"))
        .when(isnan(kda), "nan")
        .when(kda == float("inf"), "inf")
        .when(kda == float("-inf"), "-inf")
        .when(kda.isNotNull(), regexp_replace(format_string("%.2f", rounded), "0$", ""))
    )


def format_log_lines(events: DataFrame) -> DataFrame:
    """Add a pipe-delimited ``line`` column with the event's main fields. Text is not escaped."""
    formatted = {"timestamp": format_iso("timestamp"), "kda": _format_kda()}
    parts = []
    for literal, column, _, _ in Formatter().parse(LINE_FORMAT):
        parts.append(lit(literal))
        if column in formatted:
            parts.append(coalesce(formatted[column], lit(NULL_TEXT)))
        elif column:
            parts.append(spelled(column))
    return events.withColumn("line", concat(*parts))
