"""Replay stored tables through a streaming job for backfills or testing."""

from collections.abc import Callable
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame

from matchlog.operators.batches import DEFAULT_BATCHES, split_ordered_batches
from matchlog.sources.files import HIGH_COMPRESSION_CODEC
from matchlog.sources.scratch import new_scratch_path
from matchlog.streaming.job import StreamJob, read_file_stream


class ReplaySource(NamedTuple):
    """A table to replay and the column that defines its arrival order."""

    rows: DataFrame
    arrival: str


def replay(
    job_factory: Callable[[], StreamJob],
    *sources: ReplaySource,
    deliveries: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay all source rows as ordered batches of files and return the job's result.

    The job is recreated for each batch and stops after it, as a scheduled job would, so only
    persisted state carries over between batches.
    """
    job = job_factory()
    stream_inputs = [
        (new_scratch_path(job.spark, "inbox"), schema) for schema in job.inputs
    ]
    source_batches = [
        split_ordered_batches(source.rows, source.arrival, deliveries)
        for source in sources
    ]
    for batch_dfs in zip_longest(*source_batches):
        for batch_df, (path, schema) in zip(batch_dfs, stream_inputs, strict=True):
            if batch_df is not None:
                batch_df.select(*schema.names).write.parquet(
                    path, "append", compression=HIGH_COMPRESSION_CODEC
                )
        streams = [
            read_file_stream(job.spark, path, schema) for path, schema in stream_inputs
        ]
        job.start(*streams).awaitTermination()
        job = job_factory()
    return job.read()
