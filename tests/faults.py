"""Fault injection for failing a job at a chosen commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from matchlog.sources.files import Folder
from matchlog.sources.outputs import COPIES_SUFFIX


@contextmanager
def stopped_at_commit(table: str, after: int = 0) -> Iterator[None]:
    """Fail commits to ``table`` once ``after`` have succeeded, and assert that the block raises."""
    original_publish = Folder.publish_text
    attempts = count()

    def failing_publish(folder: Folder, name: str, text: str) -> None:
        is_target = (
            folder.path.endswith(table)
            or f"{table}{COPIES_SUFFIX}" in f"{folder.path}/{name}"
        )
        if is_target and next(attempts) >= after:
            raise OSError("stopped for the test")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", failing_publish)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
