"""Crash-safe in-place replacement of stored rows.

Spark cannot replace a directory atomically, so new rows are first written to a staging directory
and validated. A marker file then makes the staged copy authoritative until it is fully applied.
"""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillworks.sources import files

_PENDING, _APPLIED = "_PENDING", "_APPLIED"


@dataclass(frozen=True)
class StagingArea:
    """Staging directories whose paths start with `prefix`. `apply` commits one to the target."""

    spark: SparkSession
    prefix: str
    apply: Callable[[str], None]

    def pending(self) -> str | None:
        """Return the staging directory of a validated but interrupted replacement, if any."""
        markers = files.glob_paths(self.spark, f"{self.prefix}-*/{_PENDING}")
        return posixpath.dirname(markers[0]) if markers else None

    def recover(self) -> None:
        """Complete an interrupted replacement, leaving its staging directory for later cleanup."""
        if staging_dir := self.pending():
            self._finish(staging_dir)

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a directory for staging and validating new rows, and commit them on success."""
        if self.pending():
            raise RuntimeError(
                f"the replacement in {self.pending()} must be recovered first"
            )
        staging_dir = files.OwnedDirectory(self.spark, self.prefix)
        try:
            yield staging_dir.path
        except Exception:
            staging_dir.remove()
            raise
        files.create_marker_file(self.spark, f"{staging_dir.path}/{_PENDING}")
        self._finish(staging_dir.path)
        staging_dir.remove()

    def _finish(self, staging_dir: str) -> None:
        self.apply(staging_dir)
        files.move(self.spark, f"{staging_dir}/{_PENDING}", f"{staging_dir}/{_APPLIED}")
