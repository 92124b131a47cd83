"""Staged and versioned writes that replace an output without overwriting it in place.

An in-place overwrite deletes the old result before the new one exists, so a failed run loses both.
Here every write goes to a new directory first and is published only once it is complete.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tabforge.sources.files import (
    exists,
    is_directory,
    list_directory,
    rename,
    write_text,
)

HISTORY_DIR = "_history"

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"version=(\d+)")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for a file or directory, and move it to ``path`` if the write succeeds.

    Readers of ``path`` only ever see one run's output. The previous output is archived in a sibling ``_history``
    directory. A non-empty directory with no publish marker is left untouched and raises ``FileExistsError``.
    """
    if (
        is_directory(spark, path)
        and list_directory(spark, path)
        and not exists(spark, f"{path}/{_PUBLISHED_MARKER}")
    ):
        raise FileExistsError(
            f"{path} is a folder, but not the output of an earlier run"
        )
    parent, sep, name = path.rpartition("/")
    run_dir = f"{parent}{sep}{HISTORY_DIR}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    yield (staging_path := f"{run_dir}/new")
    if is_directory(spark, staging_path):
        write_text(spark, f"{staging_path}/{_PUBLISHED_MARKER}", "")
    if exists(spark, path):
        rename(spark, path, f"{run_dir}/replaced")
    rename(spark, staging_path, path)


@dataclass(frozen=True)
class VersionStore:
    """Versioned directories under one root, starting at ``version=000001``. Not safe for concurrent writers."""

    spark: SparkSession
    root: str

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield the path for the next version, and publish it if the write succeeds."""
        path = self._path(max(self._numbers(), default=0) + 1)
        yield path
        write_text(self.spark, f"{path}/{_PUBLISHED_MARKER}", "")

    def published(self) -> Iterator[str]:
        """Return the paths of all published versions, newest first."""
        paths = map(self._path, sorted(self._numbers(), reverse=True))
        return (
            path for path in paths if exists(self.spark, f"{path}/{_PUBLISHED_MARKER}")
        )

    def current(self) -> str:
        """Return the path of the latest published version."""
        for path in self.published():
            return path
        raise FileNotFoundError(f"nothing complete has been written to {self.root}")

    def _numbers(self) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, list_directory(self.spark, self.root))
        return [int(match[1]) for match in matches if match]

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"
