"""A commit log of sequentially numbered JSON files. The latest commit defines the table's current state."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from rowgate.sources import files


@dataclass(frozen=True)
class Commit:
    """The latest ``state`` and the commit file count in ``folder``. Data is visible only once a commit references it."""

    folder: str
    count: int
    state: dict[str, Any]

    @classmethod
    def latest(cls, spark: SparkSession, log_dir: str) -> Commit:
        """Find the latest commit by binary search to avoid a directory listing. Skips partially written commits."""
        low, high = 0, 1
        while files.exists(spark, _commit_path(log_dir, high)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (
                (middle, high)
                if files.exists(spark, _commit_path(log_dir, middle))
                else (low, middle)
            )
        for version in range(low, 0, -1):
            text = files.read_text(spark, _commit_path(log_dir, version))
            if text.endswith("\n"):
                return cls(log_dir, low, json.loads(text))
        return cls(log_dir, low, {})

    def follow_with(self, spark: SparkSession, state: dict[str, Any]) -> None:
        """Write the next commit. Raises ``FileExistsError`` if another writer has committed since this one was read."""
        files.write_text(
            spark, _commit_path(self.folder, self.count + 1), json.dumps(state) + "\n"
        )


def _commit_path(log_dir: str, version: int) -> str:
    return f"{log_dir}/{version:010d}.json"
