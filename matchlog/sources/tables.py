"""Parquet tables with atomic commits.

A write adds a new folder of Parquet files and then publishes a small JSON commit that lists each
partition's folders. A failed job therefore leaves the table unchanged, concurrent readers are
unaffected, and a read is a plain Parquet scan. A commit also records the writer's progress, which
is used to detect retried batches. A table supports only one writer at a time.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructType

from matchlog.operators.latest import latest
from matchlog.operators.sieve import find_duplicate_keys, split_by_bloom_filter
from matchlog.sources.files import HIGH_COMPRESSION_CODEC, Folder, generate_owned_name

_PARTITION_COLUMN = "table_part"
_UNPARTITIONED = "all"
_WRITTEN, _GATHERED = "data", "gathered"
# Merges into at most this many partitions are written without a rebalance shuffle.
_SMALL_MERGE_MAX_PARTITIONS = 8
# Up to this many rows, one full shuffle is faster than finding the rows that need shuffling.
_FEW_ROWS = 250_000
# A partition may have this many files more than its size requires before it is compacted.
_MAX_EXTRA_FILES = 8


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning and merge rules, fixed when the table is created.

    Attributes:
        schema: The table schema.
        partition_by: SQL expression for a row's partition, with bounded cardinality. In a keyed
            table it must depend only on the key.
        keys: The key columns of a keyed table; null is a valid key value.
        order: Ordering columns for deduplication; the greatest row per key is kept.
        totals: Alternative to ``order``: the SQL aggregate that merges each non-key column.
    """

    schema: StructType
    partition_by: str | None = None
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    totals: Mapping[str, str] = field(default_factory=dict)


class BatchId(NamedTuple):
    """Idempotency key for a write. A writer's batch numbers increase monotonically."""

    writer: str
    number: int


def _commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"


def _read_pointer_version(folder: Folder) -> int:
    """Read the version from the ``latest`` pointer file, defaulting to 0.

    The pointer is written after its commit, so it may be stale or partial, but is never ahead.
    """
    try:
        return int(folder.read_text("latest") or 0)
    except Py4JJavaError:
        return 0


class Table:
    """A table that supports appends and partition overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout | None = None
    ):
        """Open the table at ``path``. If a layout is given, a missing table opens as empty."""
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.version = _read_pointer_version(self._folder)
        while self._folder.has(_commit_path(self.version + 1)):
            self.version += 1
        if self.version:
            state = json.loads(self._folder.read_text(_commit_path(self.version)))
            self.layout = TableLayout(
                StructType.fromJson(state["schema"]), **state["layout"]
            )
            if (
                layout
                and layout.schema.simpleString() != self.layout.schema.simpleString()
            ):
                raise ValueError(
                    f"{path} holds other columns: {self.layout.schema.simpleString()}"
                )
        elif layout:
            state = {"parts": {}, "progress": {}}
            self.layout = layout
        else:
            raise FileNotFoundError(f"there is no table at {path}")
        self.progress: dict[str, Any] = state["progress"]
        self._parts: dict[str, list[str]] = state["parts"]

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current version's Parquet folders, optionally for the given partitions."""
        selected = self._parts if partitions is None else partitions
        return [
            f"{self.path}/{name}"
            for part in selected
            for name in self._parts.get(part, ())
        ]

    def unused_folders(self) -> list[str]:
        """Return the unreferenced folders left by superseded versions and failed writes."""
        written_parts = (
            self._parts_in(f"{area}/{name}")
            for area in (_WRITTEN, _GATHERED)
            for name in self._folder.names(area)
        )
        paths = {
            f"{self.path}/{name}"
            for parts in written_parts
            for (name,) in parts.values()
        }
        return sorted(paths - set(self.folders()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self.spark.read.schema(self.layout.schema).parquet(
            *self.folders(partitions)
        )

    def partition_counts(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition."""
        return dict(df.groupBy(self._partition()).count().collect())

    def locate(self, df: DataFrame, column: str) -> tuple[list[str], Column]:
        """Return the partitions and id range filter for rows that may share an id with ``df``.

        The filter is pushed down to the scan to skip older ids that wrapped into those partitions.
        """
        partitions, min_id, max_id = df.agg(
            collect_set(self._partition()), F.min(column), F.max(column)
        ).first()
        return partitions, col(column).isNull() | col(column).between(min_id, max_id)

    def has_applied(self, batch: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same writer, was committed."""
        last_committed = self.progress.get(batch.writer) if batch else None
        return last_committed is not None and last_committed >= batch.number

    def append(
        self, df: DataFrame, batch: BatchId | None = None, **progress: Any
    ) -> set[str]:
        """Append rows unless ``batch`` was already applied, and return the affected partitions.

        ``progress`` is saved in the same commit.
        """
        if self.has_applied(batch):
            return set()
        updated_parts = {
            part: self._parts.get(part, []) + new
            for part, new in self._write(df).items()
        }
        self._commit(self._parts | updated_parts, batch, progress)
        return set(updated_parts)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[str],
        batch: BatchId | None = None,
        unmoved: DataFrame | None = None,
        **progress: Any,
    ) -> None:
        """Overwrite the given partitions with ``df`` and ``unmoved``.

        ``unmoved`` holds rows read from these partitions. They are already grouped by partition,
        so they are copied without a shuffle unless they are fragmented into many small files.
        """
        rebalance = len(partitions) > _SMALL_MERGE_MAX_PARTITIONS
        if unmoved is not None and self._is_fragmented(partitions):
            df = df.select(*self.layout.schema.names).unionByName(unmoved)
            rebalance, unmoved = True, None
        written_parts = self._write(df, rebalance, unmoved=unmoved)
        if unexpected_parts := written_parts.keys() - set(partitions):
            raise ValueError(
                f"rows belong to partitions not being replaced: {sorted(unexpected_parts)}"
            )
        unchanged_parts = {
            part: self._parts[part] for part in self._parts.keys() - set(partitions)
        }
        self._commit(unchanged_parts | written_parts, batch, progress)

    def compact(self, max_folders: int = 32) -> None:
        """Compact a partition's appended folders into one when they exceed ``max_folders``.

        Compacted folders are not compacted again, so a row is copied once regardless of table size.
        """
        to_compact = set()
        for names in self._parts.values():
            if (
                len(
                    uncompacted := [name for name in names if name.startswith(_WRITTEN)]
                )
                > max_folders
            ):
                to_compact.update(uncompacted)
        if not to_compact:
            return
        paths = [f"{self.path}/{name}" for name in sorted(to_compact)]
        df = self.spark.read.schema(self.layout.schema).parquet(*paths)
        compacted_parts = self._write(df, area=_GATHERED)
        parts = {
            part: [name for name in names if name not in to_compact]
            + compacted_parts.get(part, [])
            for part, names in self._parts.items()
        }
        self._commit(parts, None, {})

    def _partition(self) -> Column:
        if not self.layout.partition_by:
            return lit(_UNPARTITIONED)
        return expr(f"coalesce(string({self.layout.partition_by}), 'null')")

    def _is_fragmented(self, partitions: Collection[str]) -> bool:
        stored = self.read(partitions)
        excess_files = len(stored.inputFiles()) - _MAX_EXTRA_FILES * len(partitions)
        return excess_files > 0 and excess_files * _FEW_ROWS > stored.count()

    def _as_stored(self, df: DataFrame) -> DataFrame:
        df = df.to(self.layout.schema.toNullable())
        return (
            df.withColumn(_PARTITION_COLUMN, self._partition())
            if self.layout.partition_by
            else df
        )

    def _write(
        self,
        df: DataFrame,
        rebalance: bool = True,
        area: str = _WRITTEN,
        unmoved: DataFrame | None = None,
    ) -> dict[str, list[str]]:
        folder = f"{area}/{self.version + 1}-{generate_owned_name()}"
        df = self._as_stored(df)
        partition_cols = [_PARTITION_COLUMN] if self.layout.partition_by else []
        if partition_cols and rebalance:
            # Rebalance to write few files per partition and split large partitions across tasks.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        if unmoved is not None:
            df = df.unionByName(self._as_stored(unmoved))
        df.write.partitionBy(*partition_cols).parquet(
            f"{self.path}/{folder}", compression=HIGH_COMPRESSION_CODEC
        )
        return self._parts_in(folder)

    def _parts_in(self, folder: str) -> dict[str, list[str]]:
        if not self.layout.partition_by:
            return {_UNPARTITIONED: [folder]}
        names = [
            name
            for name in self._folder.names(folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {unquote(name.partition("=")[2]): [f"{folder}/{name}"] for name in names}

    def _commit(
        self, parts: dict[str, list[str]], batch: BatchId | None, progress: dict
    ) -> None:
        progress = self.progress | progress | dict([batch] if batch else [])
        state = {
            "schema": self.layout.schema.jsonValue(),
            "layout": {
                name: value
                for name, value in vars(self.layout).items()
                if name != "schema"
            },
            "parts": parts,
            "progress": progress,
        }
        self._folder.publish_text(_commit_path(self.version + 1), json.dumps(state))
        self.version, self._parts, self.progress = self.version + 1, parts, progress
        self._folder.write_text("latest", str(self.version))


class KeyedTable(Table):
    """A table with one row per key. An upsert rewrites only the affected partitions."""

    def upsert(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        is_superseded: Column | None = None,
        **progress: Any,
    ) -> set[str]:
        """Upsert rows by key unless ``batch`` was already applied; return the affected partitions.

        A new row wins ties, and replaces any matching stored row where ``is_superseded`` is true.
        For a partitioned table ``df`` is evaluated several times, so cache it if it is expensive.

        When merging by ``order``, a large merge deduplicates only rows with potentially duplicate
        keys. Other new rows are written directly to their partitions, and stored ones are copied.
        """
        if self.has_applied(batch):
            return set()
        layout = self.layout
        counts = self.partition_counts(df) if layout.partition_by else {}
        affected_parts = set(counts if layout.partition_by else [_UNPARTITIONED])
        incoming = df.select(*layout.schema.names)
        stored = self.read(affected_parts)
        if not self.folders(affected_parts):
            # This lets Spark prune the stored side from the plan.
            stored = stored.limit(0)
        if counts and not layout.totals and _is_large_merge(counts, stored):
            duplicate_keys = find_duplicate_keys(
                incoming.unionByName(stored).select(*layout.keys)
            )
            (incoming, inserts), (stored, unmoved) = split_by_bloom_filter(
                incoming, duplicate_keys
            ), split_by_bloom_filter(stored, duplicate_keys)
            merged = self._merged(incoming, stored, is_superseded).unionByName(inserts)
        else:
            merged = self._merged(incoming, stored, is_superseded)
            unmoved = None
        self.overwrite(merged, affected_parts, batch, unmoved, **progress)
        return affected_parts

    def _merged(
        self, incoming: DataFrame, stored: DataFrame, is_superseded: Column | None
    ) -> DataFrame:
        layout = self.layout
        if layout.totals:
            agg_exprs = [
                expr(aggregate).alias(name) for name, aggregate in layout.totals.items()
            ]
            return incoming.unionByName(stored).groupBy(*layout.keys).agg(*agg_exprs)
        is_eligible = lit(True) if is_superseded is None else ~is_superseded
        combined = incoming.selectExpr(
            "*", "true AS _contends", "true AS _new"
        ).unionByName(
            stored.withColumns({"_contends": is_eligible, "_new": lit(False)})
        )
        deduplicated = latest(
            combined, layout.keys, ["_contends", *layout.order, "_new"]
        )
        return deduplicated.drop("_contends", "_new")


def _is_large_merge(counts: Mapping[str, int], stored: DataFrame) -> bool:
    """Return whether the merge exceeds the partition or row count limit for a small shuffle."""
    return (
        len(counts) > _SMALL_MERGE_MAX_PARTITIONS
        or sum(counts.values()) + stored.count() > _FEW_ROWS
    )


def id_range_partition_sql(
    column: str, width: int = 1 << 20, partitions: int = 1024
) -> str:
    """Return SQL that range-partitions an increasing id, so recent ids fall in few partitions.

    The ranges wrap around, which bounds the number of partitions regardless of the id values.
    """
    return f"pmod({column} div {width}, {partitions})"
