"""A date-partitioned Parquet table with appends and file compaction."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulcast.frames import create_empty_dataframe
from haulcast.session import overriding
from haulcast.sources.files import FileSystem
from haulcast.sources.journal import Journal
from haulcast.sources.parquet import replace_partitions, scan_parquet

ROWS_PER_FILE = 1_000_000

_DAYS_PER_WRITE = 128
# Otherwise Spark runs a union of single-partition DataFrames as one task.
_DISABLE_UNION_PARTITIONING = {"spark.sql.unionOutputPartitioning": "false"}


class DatePartitionedTable:
    """A table partitioned by ``date_col``. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_col: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._day = date_col
        self._files = FileSystem(spark)
        self._journal = Journal(spark, f"{path}/_compaction/journal")

    def read(self) -> DataFrame:
        if not self._files.exists(self._path):
            return create_empty_dataframe(self._spark, self._schema)
        return self._scan().select(*self._schema.names)

    def append(self, rows: DataFrame) -> None:
        """Finish any interrupted compaction, then append ``rows`` to their partitions."""
        self._finish_compaction()
        writer = rows.select(*self._schema.names).write.mode("append")
        writer.parquet(self._path, partitionBy=self._day)

    def files_per_day(self) -> DataFrame:
        """Count each partition's ``files``, its ``rows``, and the rows in its ``largest`` file."""
        file_row_counts = self._scan().groupBy(self._day, "_metadata.file_path").count()
        return file_row_counts.groupBy(self._day).agg(
            F.count("*").alias("files"),
            F.sum("count").alias("rows"),
            F.max("count").alias("largest"),
        )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> int:
        """Rewrite partitions with too many or oversized files and return the number rewritten.

        A partition that fits in one file gets one; a larger one gets at most twice the minimum
        file count. Partitions are staged first, so an interruption never loses data: the next
        compaction or append restores them from staging. Until then, reads may be incomplete.
        """
        if not self._files.exists(self._path):
            return 0
        self._finish_compaction()
        min_files = F.ceil(F.col("rows") / rows_per_file)
        is_fragmented = F.col("files") > F.when(min_files == 1, 1).otherwise(
            2 * min_files
        )
        to_compact = self.files_per_day().filter(
            is_fragmented | (F.col("largest") > rows_per_file)
        )
        days = to_compact.select(self._day, "rows").collect()
        if days:
            staging_path = f"{self._path}/_compaction/copy-{uuid.uuid4().hex}"

            def write_to_staging(compacted_df: DataFrame) -> None:
                compacted_df.write.mode("append").parquet(
                    staging_path, partitionBy=self._day
                )

            self._pack(self._scan(), days, rows_per_file, write_to_staging)
            self._note(copy=staging_path, rows_per_file=rows_per_file)
            self._finish_compaction()
            self._files.remove(staging_path)
        return len(days)

    def _finish_compaction(self) -> None:
        entry = self._journal.latest()
        if not entry or "copy" not in entry:
            return
        staged_df = scan_parquet(self._spark, entry["copy"], self._schema)
        rows_per_file = entry["rows_per_file"]
        days = staged_df.groupBy(self._day).count().collect()

        def write_to_table(compacted_df: DataFrame) -> None:
            replace_partitions(compacted_df, self._path, [self._day], rows_per_file)

        self._pack(staged_df, days, rows_per_file, write_to_table)
        self._note()

    def _pack(
        self,
        rows: DataFrame,
        days: Sequence[Row],
        rows_per_file: int,
        write_fn: Callable,
    ) -> None:
        """Coalesce date partitions and pass them to ``write_fn`` in batches, without a shuffle.

        ``days`` holds (date, row count) pairs. Each date is read by one task per file it needs.
        Only a task's last file can be underfilled, so the file count stays below twice the minimum.
        """
        coalesced_dfs = [
            rows.filter(F.col(self._day).eqNullSafe(day)).coalesce(
                ceil(row_count / rows_per_file)
            )
            for day, row_count in days
        ]
        with overriding(self._spark, _DISABLE_UNION_PARTITIONING):
            for start in range(0, len(coalesced_dfs), _DAYS_PER_WRITE):
                batch_df = reduce(
                    DataFrame.union, coalesced_dfs[start : start + _DAYS_PER_WRITE]
                )
                write_fn(batch_df)

    def _note(self, **details: object) -> None:
        sequence_number = (self._journal.latest() or {"number": 0})["number"] + 1
        self._journal.put(
            f"{sequence_number:09d}", {"number": sequence_number, **details}
        )

    def _scan(self) -> DataFrame:
        return scan_parquet(self._spark, self._path, self._schema)
