"""Top-N selection and deduplication by key.

A filter on ``row_number`` lets Spark apply the per-key limit in every map task before the
shuffle, so even a hot key that holds most of the table sends only a few rows to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from matchlog.schemas import EVENT_KEY


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order``, ranked from 1 in the column ``place``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(place, row_number().over(window)).filter(col(place) <= n)


def top_overall(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, ranked from 1 in a leading ``place`` column."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("place"), "*")


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` values per key; null is a valid key value."""
    newest_first = [desc(name) for name in order]
    return top_per_key(df, keys, newest_first, 1, place="_recency").drop("_recency")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, assuming that rows with the same key are exact duplicates."""
    return latest(df, [key], [key])


def get_latest_events(history: DataFrame) -> DataFrame:
    """Return the serving table's view: the latest version of each event, including null keys."""
    return latest(history, EVENT_KEY, ["event_id"])


def drop_superseded_events(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate ``candidates``, a subset of ``history``, and drop those with a later version.

    The candidates can be filtered at the scan, and only three columns of the history are read.
    """
    latest_versions = history.groupBy(*EVENT_KEY).agg(
        F.max("event_id").alias("event_id")
    )
    return deduplicate_by_key(candidates, "event_id").join(
        latest_versions, "event_id", "semi"
    )


def current_events(history: DataFrame) -> DataFrame:
    """Return the latest version of each event with a non-null match id and slot.

    Each match has one row per slot, regardless of how often it was fetched.
    """
    return get_latest_events(filter_not_null(history, *EVENT_KEY))


def get_latest_matches(history: DataFrame) -> DataFrame:
    """Return the latest event per non-null match id, which carries the match's final header."""
    return latest(filter_not_null(history, "match_id"), ["match_id"], ["event_id"])


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the most recently landed document per non-null match id."""
    return latest(filter_not_null(documents, "match_id"), ["match_id"], ["fetch_id"])


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, pushes down to Parquet."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
