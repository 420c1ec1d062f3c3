"""A versioned Parquet table with partition-level upserts."""

import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulcast.frames import create_empty_dataframe
from haulcast.operators.hot_keys import HotGroups
from haulcast.session import get_setting
from haulcast.sources.files import FileSystem
from haulcast.sources.journal import Journal
from haulcast.sources.parquet import DENSE_CODEC
from haulcast.workspace import ScratchFolder

KEY_BUCKETS = 2
RETAINED_VERSIONS = 3


class Part(NamedTuple):
    """A table partition, identified by date and key hash bucket."""

    day: date
    bucket: int

    @classmethod
    def named(cls, name: str) -> "Part":
        day, bucket = name.split("_")
        return cls(date.fromisoformat(day), int(bucket))


class UpsertTable:
    """A table partitioned by ``date_col``, which must not be null, and by a hash of ``keys``.

    Spark cannot safely overwrite files it is reading, so updates are copy-on-write: they write the
    affected partitions to a new directory, then commit a journal entry mapping every partition to
    its current directory. A job that fails before the commit leaves the table unchanged.
    Concurrent writers are not supported.

    A writer deletes directories it created once no retained version references them. The bucket
    count is fixed by ``spark.haulcast.keyBuckets`` at the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_col: str | Column,
        keys: Sequence[str] = (),
    ) -> None:
        self.schema = schema
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark)
        self._versions = Journal(spark, f"{path}/versions")
        self._own_folders: set[str] = set()
        self._recent_folders: deque[set[str]] = deque(maxlen=RETAINED_VERSIONS)
        configured_buckets = (
            int(get_setting(spark, "keyBuckets") or KEY_BUCKETS) if keys else 1
        )
        self._buckets = self._current().get("buckets", configured_buckets)
        self._identity = (
            [date_col, *keys] if keys and isinstance(date_col, str) else None
        )
        date_col = (F.col(date_col) if isinstance(date_col, str) else date_col).cast(
            "date"
        )
        bucket = F.pmod(F.xxhash64(*keys), F.lit(self._buckets)) if keys else F.lit(0)
        self._part = F.concat_ws("_", date_col, bucket).alias("part")

    def parts(self) -> set[Part]:
        """Return the non-empty partitions."""
        return set(map(Part.named, self._current()["folders"]))

    def parts_of(self, df: DataFrame) -> set[Part]:
        """Collect the partitions that ``df`` touches, at most one per date and bucket."""
        return {
            Part.named(row.part) for row in df.select(self._part).distinct().collect()
        }

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch has already been committed."""
        return batch_id <= self._current()["batch_id"]

    def read(self, partitions: Collection[Part] | None = None) -> DataFrame:
        """Read a snapshot of some or all partitions, valid through the next two updates."""
        paths = [
            f"{self._path}/{folder}"
            for name, folder in self._current()["folders"].items()
            if partitions is None or Part.named(name) in partitions
        ]
        if not paths:
            return create_empty_dataframe(self._spark, self.schema)
        return self._spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Part] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with ``df``."""
        self._write(self._with_part(df).hint("rebalance", "part"), partitions, batch_id)

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self._part)

    def _write(
        self, df: DataFrame, partitions: Collection[Part] | None, batch_id: int | None
    ) -> None:
        current = self._current()
        data_dir = f"data/{uuid.uuid4().hex}"
        df.write.partitionBy("part").parquet(
            f"{self._path}/{data_dir}", compression=DENSE_CODEC
        )
        written_dirs = {
            name.removeprefix("part="): f"{data_dir}/{name}"
            for name in self._files.names_in(f"{self._path}/{data_dir}")
        }
        unchanged_dirs = {
            name: folder
            for name, folder in current["folders"].items()
            if partitions is not None and Part.named(name) not in partitions
        }
        if conflicts := written_dirs.keys() & unchanged_dirs.keys():
            raise ValueError(
                f"Rows of {sorted(conflicts)} lie outside the parts to replace"
            )
        entry = {
            "version": current["version"] + 1,
            "batch_id": current["batch_id"] if batch_id is None else batch_id,
            "buckets": self._buckets,
            "folders": unchanged_dirs | written_dirs,
        }
        self._versions.put(f"{entry['version']:012d}", entry)
        self._own_folders.update(written_dirs.values())
        self._expire(in_use=set(entry["folders"].values()))

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to their existing and new rows.

        An already committed ``batch_id`` is skipped, so retries do not double-count.

        A keyed table is range-partitioned by its date column and keys. If ``merge_fn`` groups by
        those columns, the aggregation and the write share one shuffle. Updates for hot keys are
        pre-aggregated to avoid task skew.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return
        if not (partitions := self.parts_of(updates_df)):
            return
        existing_df = self.read(partitions)
        updates_df = updates_df.select(*self.schema.names)
        if not self._identity:
            self.replace(
                merge_fn(existing_df.unionByName(updates_df)), partitions, batch_id
            )
            return
        with ScratchFolder(self._spark, "table") as scratch:
            regular_df, hot_df = HotGroups(updates_df, self._identity, scratch).split(
                updates_df
            )
            combined_df = existing_df.union(regular_df).union(
                merge_fn(hot_df).select(*self.schema.names)
            )
            merged_df = merge_fn(combined_df.repartitionByRange(*self._identity))
            self._write(self._with_part(merged_df), partitions, batch_id)

    def superseded(self) -> list[str]:
        """List directories the table no longer uses, for a retention job to delete between runs."""
        in_use = set(self._current()["folders"].values())
        return [
            f"{self._path}/data/{commit_dir}/{partition_dir}"
            for commit_dir in self._files.names_in(f"{self._path}/data")
            for partition_dir in self._files.names_in(f"{self._path}/data/{commit_dir}")
            if f"data/{commit_dir}/{partition_dir}" not in in_use
        ]

    def _expire(self, in_use: set[str]) -> None:
        self._recent_folders.append(in_use)
        expired_dirs = self._own_folders.difference(*self._recent_folders)
        self._own_folders -= expired_dirs
        active_commit_dirs = {folder.rpartition("/")[0] for folder in self._own_folders}
        for folder in expired_dirs:
            commit_dir = folder.rpartition("/")[0]
            self._files.remove(
                f"{self._path}/{folder if commit_dir in active_commit_dirs else commit_dir}"
            )

    def _current(self) -> dict:
        return self._versions.latest() or {"version": 0, "batch_id": -1, "folders": {}}
