"""Landing zone input tables, each stored as a ``NAME.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlog import schemas
from matchlog.operators.latest import current_events
from matchlog.operators.rosters import current_rosters
from matchlog.sources.files import count_row_groups
from matchlog.sources.heroes import load_hero_dimension

_MAX_REPARTITION_ROW_GROUPS = 32


@dataclass(frozen=True)
class Landing:
    """Reads each landing table with its declared schema, avoiding schema inference."""

    spark: SparkSession
    folder: str

    def player_events(self) -> DataFrame:
        """Read the append-only event history, including refetches and replays."""
        return self._read("player_events", schemas.PLAYER_EVENTS)

    def current_events(self) -> DataFrame:
        """Return the latest version of each event with a non-null match id and player slot."""
        return current_events(self.player_events())

    def current_rosters(self) -> DataFrame:
        """Return current events partitioned by match, so per-match operations avoid a shuffle."""
        return current_rosters(self.player_events())

    def event_log(self) -> DataFrame:
        """Read the message log: one keyed JSON record per event sent."""
        return self._read("event_log", schemas.EVENT_LOG)

    def match_documents(self) -> DataFrame:
        """Read the typed, nested match documents: one row per fetch."""
        return self._read("match_documents", schemas.MATCH_DOCUMENTS)

    def match_listings(self) -> DataFrame:
        """Read the recent-match listings returned to each collector run."""
        return self._read("match_listings", schemas.MATCH_LISTINGS)

    def match_responses(self) -> DataFrame:
        """Read the raw response to every match request."""
        return self._read("match_responses", schemas.MATCH_RESPONSES)

    def match_drafts(self) -> DataFrame:
        """Read match picks and bans in draft order: one row per fetch."""
        return self._read("match_drafts", schemas.MATCH_DRAFTS)

    def hero_snapshots(self) -> DataFrame:
        """Read hero statistics snapshots: one JSON array per row."""
        return self._read("hero_snapshots", schemas.HERO_SNAPSHOTS)

    def heroes(self) -> DataFrame:
        """Load the hero dimension from the catalog, using the fallback list if needed."""
        return load_hero_dimension(
            lambda: self._read("hero_catalog", schemas.HERO_LIST),
            lambda: self._read("hero_fallback", schemas.HERO_LIST),
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small Parquet input across all cores before costly per-row work like parsing.

    Each row group is read by a single task and can hold enough compressed JSON to become a
    bottleneck. An input with enough row groups for the available cores is returned unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    threshold = min(cores // 2, _MAX_REPARTITION_ROW_GROUPS)
    if (
        len(files) > threshold
        or sum(count_row_groups(spark, file) for file in files) > threshold
    ):
        return df
    return df.repartition(cores)
