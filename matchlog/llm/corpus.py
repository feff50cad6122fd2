"""Readers for landed corpus tables, each stored as a ``NAME.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchlog.sources.landing import repartition_small_input


@dataclass(frozen=True)
class Corpus:
    """Reads the documents table and its related tables from one folder."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return repartition_small_input(self._read("documents"))

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: ``doc_id`` and ``toxic`` (0 or 1)."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items to exclude from training: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
