"""A persistent log of job activity, read by later runs and by operators."""

import json
import logging
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from haulcast.sources.files import FileSystem

log = logging.getLogger(__name__)


class Journal:
    """A directory of immutable entries, each written atomically as a small JSON file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = FileSystem(spark)
        self._path = path

    def get(self, name: str) -> dict[str, Any] | None:
        path = f"{self._path}/{name}.json"
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def latest(self) -> dict[str, Any] | None:
        """Return the entry whose name sorts last, or ``None`` if the journal is empty."""
        name = next(self._files.names_from_last(self._path), None)
        return self.get(name.removesuffix(".json")) if name else None

    def put(self, name: str, entry: dict[str, Any]) -> None:
        self._files.create_text(
            f"{self._path}/{name}.json", json.dumps(entry, default=str)
        )

    def append(self, entry: dict[str, Any]) -> None:
        """Log an entry and store it under a name based on the current timestamp."""
        log.info("%s: %s", self._path, entry)
        self.put(f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}", entry)
