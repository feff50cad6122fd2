"""The hero dimension: one name per hero id."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    max_by,
    octet_length,
    posexplode,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from matchlog.schemas import HERO_LIST, subset

logger = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 8 << 20
_BYTES_PER_ROW = 32

HeroSource = Callable[[], DataFrame]


def read_hero_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a hero list in the source's JSON array format, keeping each entry's position."""
    entries = from_json("value", ArrayType(subset(HERO_LIST, "id", "localized_name")))
    exploded_df = spark.read.text(path, wholetext=True).select(posexplode(entries))
    return exploded_df.filter("col.id IS NOT NULL").select(
        col("pos").cast("long"), "col.*"
    )


def _estimate_size_bytes(hero_list: DataFrame) -> int:
    """Estimate the list's in-memory size in bytes, returning 0 only if it is empty."""
    row_bytes = zeroifnull(octet_length("localized_name")) + _BYTES_PER_ROW
    return hero_list.agg(F.sum(row_bytes)).first()[0] or 0


def load_hero_dimension(primary: HeroSource, fallback: HeroSource) -> DataFrame:
    """Load ``hero_id`` and ``hero_name``, deduplicating by id and keeping the last name listed.

    If the primary list is empty or unreadable, the fallback replaces it entirely. The two are never
    merged, since fallback names may be stale. The sources are callables because even opening one
    can fail. The result gets a broadcast hint only if it fits within ``MAX_BROADCAST_BYTES``.
    """
    try:
        hero_list = primary()
        size_bytes = _estimate_size_bytes(hero_list)
    except (PySparkException, Py4JJavaError) as error:
        logger.warning("the hero catalog cannot be read: %s", error)
        size_bytes = 0
    if not size_bytes:
        logger.warning("using the fallback hero list")
        hero_list = fallback()
        size_bytes = _estimate_size_bytes(hero_list)
    heroes = hero_list.groupBy(col("id").alias("hero_id")).agg(
        max_by("localized_name", "pos").alias("hero_name")
    )
    return broadcast(heroes) if size_bytes <= MAX_BROADCAST_BYTES else heroes
