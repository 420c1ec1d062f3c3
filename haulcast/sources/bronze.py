"""The bronze layer: shipments and weather as UTF-8 CSV with a header and a fixed column order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulcast import schemas


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file's schema and header names, matched by position."""

    schema: StructType
    header: tuple[str, ...]

    @property
    def header_line(self) -> str:
        return ",".join(self.header)


SHIPMENT_LAYOUT = CsvLayout(
    schemas.BRONZE_SHIPMENTS_SCHEMA, tuple(schemas.BRONZE_SHIPMENTS_SCHEMA.names)
)
WEATHER_LAYOUT = CsvLayout(
    schemas.WEATHER_SCHEMA, ("city", "date", *schemas.WEATHER_MEASURES)
)

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Fail on a mismatched header or a malformed record instead of returning a row of nulls.
_STRICT_READ_OPTIONS = {
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
# Multiline CSV is not splittable, so one task reads each file. This keeps files near 100 MB.
_ROWS_PER_FILE = 1_000_000


def scan_shipments_csv(
    spark: SparkSession, path: str, infer: bool = False
) -> DataFrame:
    """Read bronze shipments from a file or directory, with the declared schema unless ``infer``."""
    return _scan(spark, path, SHIPMENT_LAYOUT, infer)


def scan_weather_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read bronze weather from a file or directory, with the declared schema unless ``infer``."""
    return _scan(spark, path, WEATHER_LAYOUT, infer)


def write_shipments_csv(
    shipments: DataFrame, path: str, mode: str = "overwrite"
) -> None:
    """Overwrite or append to bronze shipments.

    Timestamps are truncated to seconds. ``event_date`` is derived from the timestamp when present.
    """
    event_date = F.coalesce(F.col("event_timestamp").cast("date"), "event_date")
    write_csv(
        shipments.withColumn("event_date", event_date), path, SHIPMENT_LAYOUT, mode
    )


def write_weather_csv(weather: DataFrame, path: str) -> None:
    """Overwrite bronze weather."""
    write_csv(weather, path, WEATHER_LAYOUT)


def write_if_nonempty(
    df: DataFrame, path: str, write_fn: Callable[[DataFrame, str], None]
) -> bool:
    """Write only if ``df`` has rows, so an upstream outage cannot erase existing data."""
    if df.isEmpty():
        return False
    write_fn(df, path)
    return True


def _scan(spark: SparkSession, path: str, layout: CsvLayout, infer: bool) -> DataFrame:
    reader = spark.read.options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS)
    if infer:
        return reader.csv(path, inferSchema=True).toDF(*layout.schema.names)
    column_types = {
        name: field.dataType for name, field in zip(layout.header, layout.schema)
    }
    return reader.csv(path, schema=schemas.build_schema(**column_types)).toDF(
        *layout.schema.names
    )


def write_csv(
    df: DataFrame, path: str, layout: CsvLayout, mode: str = "overwrite"
) -> None:
    """Overwrite or append to a bronze table, writing the layout's columns unmodified."""
    (
        df.select(*layout.schema.names)
        .toDF(*layout.header)
        .write.mode(mode)
        .options(
            **_CSV_OPTIONS, emptyValue="", timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
        )
        .option("maxRecordsPerFile", _ROWS_PER_FILE)
        .csv(path)
    )
