"""Find and clean up orphaned folders left by superseded versions and failed writes."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from matchlog.sources.files import Folder
from matchlog.sources.outputs import COPIES_SUFFIX
from matchlog.sources.tables import Table

# Maximum folder depth of a store under the output root.
_MAX_DEPTH = 3


def _walk_superseded(spark: SparkSession, path: str, depth: int) -> Iterator[str]:
    folder = Folder(spark, path)
    if path.endswith(COPIES_SUFFIX):
        yield from (f"{folder.path}/{name}" for name in folder.subfolders())
    elif folder.has("latest"):
        yield from Table(spark, path).unused_folders()
    elif depth:
        for name in folder.subfolders():
            yield from _walk_superseded(spark, f"{path}/{name}", depth - 1)


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List the folders under ``root`` that no table or output references.

    Call this only when no writes to ``root`` are in progress.
    """
    return list(_walk_superseded(spark, root, _MAX_DEPTH))


def clear_superseded(spark: SparkSession, root: str) -> list[str]:
    """Delete the superseded folders written by this process, and return the remaining ones.

    Folders from other runs are left to the storage system's retention policy. A query that is still
    reading a deleted version fails and must be retried.
    """
    folder = Folder(spark, root)
    return [
        path
        for path in list_superseded_folders(spark, root)
        if not folder.remove_own(path)
    ]
