"""Storage locations of the data lake layers, resolved from the Spark session config."""

import uuid
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from haulcast.frames import create_empty_dataframe
from haulcast.schemas import WEATHER_SCHEMA
from haulcast.session import SETTINGS_PREFIX, is_local_mode, get_setting
from haulcast.sources.bronze import scan_shipments_csv, scan_weather_csv
from haulcast.sources.files import FileSystem
from haulcast.sources.journal import Journal
from haulcast.sources.warehouse import Warehouse, embedded_database_url
from haulcast.workspace import new_scratch_path, get_shared_root

GOLD_TABLE = "fact_shipment_risk"


def object_store_options(
    endpoint: str | None, access_key: str | None = None, secret_key: str | None = None
) -> dict[str, str]:
    """Return Hadoop options that point ``s3a://`` paths at an S3-compatible store.

    Without keys, Hadoop falls back to its default credential provider chain.
    """
    options = {
        "fs.s3a.endpoint": endpoint,
        "fs.s3a.path.style.access": endpoint and "true",
        "fs.s3a.access.key": access_key,
        "fs.s3a.secret.key": secret_key,
    }
    return {name: value for name, value in options.items() if value}


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers, plus their auxiliary tables and journals."""

    spark: SparkSession
    root: str
    gold_table: str = GOLD_TABLE
    silver_path: str | None = None
    embedded_database: str | None = None

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Lake":
        """The lake at ``spark.haulcast.lake.root``, or else a new one in the shared folder."""
        setting_names = ("endpoint", "access.key", "secret.key")
        store_options = object_store_options(
            *[get_setting(spark, f"store.{name}") for name in setting_names]
        )
        for name, value in store_options.items():
            spark.conf.set(name, value)
        root = get_setting(spark, "lake.root")
        base = cls(spark, root) if root else cls.scratch(spark)
        gold_table = get_setting(spark, "warehouse.table", base.gold_table)
        silver_path = get_setting(spark, "lake.silver")
        return cls(spark, base.root, gold_table, silver_path, base.embedded_database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake under the shared root, with a unique gold table name."""
        return cls(
            spark,
            new_scratch_path(spark, "lake"),
            gold_table=f"{GOLD_TABLE}_{uuid.uuid4().hex[:8]}",
            embedded_database=f"{get_shared_root(spark)}/warehouse",
        )

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    @property
    def bronze_shipments(self) -> str:
        return self.path("bronze/shipments")

    @property
    def bronze_weather(self) -> str:
        return self.path("bronze/weather")

    @property
    def silver(self) -> str:
        return self.silver_path or self.path("silver/shipment_risk")

    def journal(self, job_name: str) -> Journal:
        return Journal(self.spark, self.path(f"journal/{job_name}"))

    @property
    def warehouse(self) -> Warehouse:
        """The database at ``spark.haulcast.warehouse.url``, or else an embedded one."""
        setting_names = ("driver", "user", "password")
        jdbc_options = {
            name: get_setting(self.spark, f"warehouse.{name}") for name in setting_names
        }
        return Warehouse(
            self.spark,
            get_setting(self.spark, "warehouse.url") or self._embedded_url(),
            {name: value for name, value in jdbc_options.items() if value},
            int(
                get_setting(self.spark, "warehouse.connections")
                or Warehouse.connections
            ),
        )

    def exists(self, path: str) -> bool:
        return FileSystem(self.spark).exists(path)

    def read_bronze_shipments(self) -> DataFrame:
        if not self.exists(self.bronze_shipments):
            raise FileNotFoundError(
                f"No bronze shipments at {self.bronze_shipments}: land or generate them first"
            )
        return scan_shipments_csv(self.spark, self.bronze_shipments)

    def read_bronze_weather(self) -> DataFrame:
        """Read bronze weather, or return an empty DataFrame if none has been ingested yet."""
        if not self.exists(self.bronze_weather):
            return create_empty_dataframe(self.spark, WEATHER_SCHEMA)
        return scan_weather_csv(self.spark, self.bronze_weather)

    def read_gold(self) -> DataFrame:
        return self.warehouse.read(self.gold_table, split_on="event_timestamp")

    def _embedded_url(self) -> str:
        database_uri = urlsplit(self.embedded_database or self.path("warehouse"))
        if not is_local_mode(self.spark) or database_uri.scheme not in ("", "file"):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}warehouse.url to a database that all executors can reach"
            )
        return embedded_database_url(self.spark, database_uri.path)
