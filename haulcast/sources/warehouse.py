"""JDBC access to the gold layer tables in a relational database."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_JDBC_BATCH_SIZE = 2_000
_MAX_LOAD_ATTEMPTS = 3
_ROW_KEY = "row_key"
# Tuned for bulk loads, where writers block on locks and the transaction log grows quickly.
_DERBY_BULK_LOAD_PROPERTIES = {
    "derby.locks.waitTimeout": "1800",
    "derby.storage.logBufferSize": str(2**20),
    "derby.storage.logSwitchInterval": str(2**24),
    "derby.storage.checkpointInterval": str(2**27),
}
# Derby can hang when several threads create and drop tables concurrently.
_DERBY_LOAD_LOCK = Lock()


@dataclass(frozen=True)
class Warehouse:
    """A JDBC database client that uses at most ``connections`` concurrent connections.

    Tasks never write directly to a target table. They load a staging table, which is validated by
    row count and then published in one transaction, so readers never see a partial write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the timestamp column ``split_on``."""
        predicates = self._time_ranges(table, split_on) if split_on else None
        options = {"preferTimestampNTZ": "true", "fetchsize": str(_JDBC_BATCH_SIZE)}
        if self._is_derby:
            # Spark stores strings in Derby as CLOBs, which Derby cannot compare.
            options["pushDownPredicate"] = "false"
        return self.spark.read.jdbc(
            self.url,
            table,
            predicates=predicates,
            properties={**options, **self.properties},
        ).drop(_ROW_KEY)

    def replace(self, table: str, df: DataFrame) -> int:
        """Overwrite a table's data and schema with ``df`` and return the row count."""
        with self._staged(table, df) as (staging, row_count):
            drop_statements = [f"DROP TABLE {table}"] if self.has_table(table) else []
            self._run_transaction(*drop_statements, self._rename(staging, table))
        return row_count

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` into a table, matching on ``keys``, which must be unique in ``df``.

        Databases may ignore case or trailing spaces when comparing strings, and cannot index long
        ones. Rows are therefore matched on a hash of their keys, stored in the ``row_key`` column.
        The hash is prefixed with the start of the first key, so a leading timestamp key clusters
        new rows in the index.
        """
        key_strings = [F.col(key).cast("string") for key in keys]
        digest = F.sha2(F.to_json(F.array(*key_strings)), 256)
        row_key = F.concat(key_strings[0].substr(1, 16), digest.substr(1, 32))
        keyed_df = df.withColumn(_ROW_KEY, row_key).sortWithinPartitions(_ROW_KEY)
        key_type = f"{_ROW_KEY} VARCHAR(64)"
        key = _quote_columns([_ROW_KEY])
        columns = _quote_columns(keyed_df.columns)
        with self._staged(table, keyed_df, createTableColumnTypes=key_type) as (
            staging,
            _,
        ):
            # Indexing both tables keeps the delete from being quadratic, whatever the join order.
            index_name = f"{_unqualified_table_name(staging)}_key"
            self._run_transaction(
                f"CREATE UNIQUE INDEX {index_name} ON {staging} ({key})"
            )
            if self.has_table(table):
                match_subquery = (
                    f"SELECT 1 FROM {staging} s WHERE s.{key} = {table}.{key}"
                )
                self._run_transaction(
                    f"DELETE FROM {table} WHERE EXISTS ({match_subquery})",
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
                )
            else:
                self._run_transaction(self._rename(staging, table))

    def has_table(self, table: str) -> bool:
        schema, _, name = table.rpartition(".")
        with self._connection() as connection:
            metadata = connection.getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            schema = normalize_case(schema) or connection.getSchema()
            return metadata.getTables(None, schema, normalize_case(name), None).next()

    @contextmanager
    def _staged(
        self, table: str, df: DataFrame, **options: str
    ) -> Iterator[tuple[str, int]]:
        """Load ``df`` into a new staging table and yield its name and row count.

        The staging table is dropped on exit unless it has been renamed.
        """
        staging = f"{table}_{uuid.uuid4().hex[:8]}"
        with _DERBY_LOAD_LOCK if self._is_derby else nullcontext():
            try:
                yield staging, self._fill(staging, df, options)
            finally:
                if self.has_table(staging):
                    self._run_transaction(f"DROP TABLE {staging}")

    def _fill(self, staging: str, df: DataFrame, options: dict[str, str]) -> int:
        """Write ``df`` to the staging table in parallel and return the row count.

        If an executor is lost after a task commits but before it reports success, the retried task
        inserts duplicates. The row count check detects this and restarts the load.
        """
        limits = {
            "numPartitions": str(self.connections),
            "batchsize": str(_JDBC_BATCH_SIZE),
        }
        properties = {**limits, **options, **self.properties}
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            df.filter(F.lit(False)).write.jdbc(
                self.url, staging, "overwrite", properties
            )
            if self._is_derby:
                # Serialized writes are faster in Derby, and a table lock avoids per-row locks.
                self._run_transaction(f"ALTER TABLE {staging} LOCKSIZE TABLE")
            df.write.jdbc(self.url, staging, "append", properties)
            [(loaded_count,)] = self._query(f"SELECT COUNT(*) AS loaded FROM {staging}")
            if loaded_count == expected_count:
                return loaded_count
            log.warning(
                "%s holds %d rows in place of %d", staging, loaded_count, expected_count
            )
        raise RuntimeError(
            f"Could not load exactly {expected_count} rows into {staging}"
        )

    def _time_ranges(self, table: str, column: str) -> list[str] | None:
        """Build predicates that split all rows into disjoint time ranges of similar row count.

        Bounds are derived from daily row counts, so outlier timestamps do not skew the partitions.
        """
        if self.connections == 1:
            return None
        quoted = _quote_columns([column])
        daily_stats = self._query(
            f"SELECT MIN({quoted}) AS earliest, MAX({quoted}) AS latest, COUNT(*) AS day_rows"
            f" FROM {table} WHERE {quoted} IS NOT NULL GROUP BY CAST({quoted} AS DATE)"
        )
        timestamps = sorted(
            set(_compute_partition_bounds(sorted(daily_stats), self.connections))
        )
        if not timestamps:
            return None
        bounds = [
            f"{{ts '{timestamp.isoformat(' ', 'seconds')}'}}"
            for timestamp in timestamps
        ]
        return [
            f"{quoted} IS NULL OR {quoted} < {bounds[0]}",
            *[
                f"{quoted} >= {start} AND {quoted} < {end}"
                for start, end in pairwise(bounds)
            ],
            f"{quoted} >= {bounds[-1]}",
        ]

    def _query(self, query: str) -> list[Row]:
        return self.read(f"({query}) answer").collect()

    def _rename(self, table: str, new_name: str) -> str:
        if self._is_derby:
            return f"RENAME TABLE {table} TO {_unqualified_table_name(new_name)}"
        return f"ALTER TABLE {table} RENAME TO {_unqualified_table_name(new_name)}"

    def _run_transaction(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a JDBC connection, rolling back any uncommitted work on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if driver := self.properties.get("driver"):
            # DriverManager only sees a driver from a Spark-added jar once Spark registers it.
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver
            )
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")


def embedded_database_url(spark: SparkSession, db_dir: str) -> str:
    """Return the JDBC URL of a local embedded Derby database, reachable only by in-process tasks.

    Derby converts timestamps through the JVM time zone, so it confuses the two hours around a DST
    transition. ``build_session`` sets the JVM to UTC; this logs a warning if the zone observes DST.
    """
    java = spark._jvm.java
    if java.util.TimeZone.getDefault().observesDaylightTime():
        log.warning(
            "The JVM isn't on UTC: the embedded database may shift times by an hour"
        )
    for name, value in {
        **_DERBY_BULK_LOAD_PROPERTIES,
        "derby.stream.error.file": f"{db_dir}.log",
    }.items():
        java.lang.System.getProperties().putIfAbsent(name, value)
    Path(db_dir).parent.mkdir(parents=True, exist_ok=True)
    return f"jdbc:derby:{db_dir};create=true"


def _compute_partition_bounds(
    daily_stats: Sequence[Row], num_ranges: int
) -> Iterator[datetime]:
    """Yield timestamps that split the rows evenly, assuming a uniform distribution within a day."""
    step = sum(day_rows for _, _, day_rows in daily_stats) / num_ranges
    rows_before, bound_index = 0, 1
    for earliest, latest, day_rows in daily_stats:
        while bound_index < num_ranges and bound_index * step <= rows_before + day_rows:
            yield earliest + (latest - earliest) * (
                (bound_index * step - rows_before) / day_rows
            )
            bound_index += 1
        rows_before += day_rows


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def _unqualified_table_name(table: str) -> str:
    return table.rpartition(".")[2]
