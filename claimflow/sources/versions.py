"""Store outputs as numbered, immutable version directories.

Parquet has no transactions, so a job never modifies an existing directory. It writes the next version
and then commits it with a completion marker. Readers skip unmarked directories, so a job that fails
midway leaves the previous version intact. Concurrent writers to the same output are not supported.
"""

import json
import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from claimflow.sources import files
from claimflow.sources.scratch import Counts

REPLACE = "replace"
APPEND = "append"
REVISE = "revise"

_VERSION_DIR_GLOB = "[0-9]" * 8 + "-*"
_COMPLETE = "_COMPLETE"
_COUNTS_FILE = "_counts.json"


@dataclass(frozen=True)
class Version:
    """A version directory named ``<number>-<mode>`` or ``<number>-<mode>-<run>``."""

    path: str
    number: int
    mode: str
    run: str | None = None

    @classmethod
    def at(cls, path: str) -> "Version":
        """Parse a version from its directory path."""
        number, *rest = posixpath.basename(path).split("-", 2)
        return cls(path, int(number), *rest)


@dataclass(frozen=True)
class VersionHistory:
    """All versions of one output."""

    spark: SparkSession
    path: str

    def complete(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = files.glob(self.spark, f"{self.path}/{_VERSION_DIR_GLOB}/{_COMPLETE}")
        return [Version.at(posixpath.dirname(marker)) for marker in markers]

    def of_run(self, run: str) -> Version | None:
        """Return the version committed by the given run, or None."""
        return next(
            (version for version in self.complete() if version.run == run), None
        )

    def counts(self, version: Version) -> Counts:
        """Return the metrics recorded when the version was written."""
        path = f"{version.path}/{_COUNTS_FILE}"
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else {}
        )

    def add(
        self, mode: str, write: Callable[[str], Counts | None], run: str | None = None
    ) -> Version:
        """Write and commit the next version using ``write``. If ``run`` already committed one, return that instead."""
        if run and (committed := self.of_run(run)):
            return committed
        version_dirs = files.glob(self.spark, f"{self.path}/{_VERSION_DIR_GLOB}")
        number = Version.at(version_dirs[-1]).number + 1 if version_dirs else 1
        path = f"{self.path}/{number:08d}-{mode}" + (f"-{run}" if run else "")
        if counts := write(path):
            files.write_text(self.spark, f"{path}/{_COUNTS_FILE}", json.dumps(counts))
        files.write_text(self.spark, f"{path}/{_COMPLETE}", "")
        return Version.at(path)
