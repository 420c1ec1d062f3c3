"""Scratch storage for jobs whose intermediate tables are about as large as the corpus."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from haulcast.session import overriding
from haulcast.workspace import ScratchFolder

# Once a table is written to shared storage, its upstream shuffle files are no longer needed.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class ScratchTables(ExitStack):
    """Temporary tables in shared storage that are deleted when the ``with`` block exits."""

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a scratch table once and return a DataFrame that reads it back."""
        return _store(df, self.enter_context(ScratchFolder(df.sparkSession, "table")))


def materialize(df: DataFrame) -> DataFrame:
    """Like ``ScratchTables.store``, but keep the table so a lazy result can still read it."""
    return _store(df, ScratchFolder(df.sparkSession, "table"))


def _store(df: DataFrame, folder: ScratchFolder) -> DataFrame:
    with overriding(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return folder.store(df)
