"""The input tables, each stored as ``<name>.parquet`` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulcast import schemas

INPUT_SCHEMAS = {
    "shipments": schemas.SHIPMENTS_SCHEMA,
    "weather_daily": schemas.WEATHER_SCHEMA,
    "weather_responses": schemas.RESPONSES_SCHEMA,
    "shipment_csv": schemas.CSV_LINES_SCHEMA,
    "weather_csv": schemas.CSV_LINES_SCHEMA,
    "cities": schemas.CITIES_SCHEMA,
    "routes": schemas.ROUTES_SCHEMA,
}


@dataclass(frozen=True)
class InputTables:
    """Reads the input tables with explicit schemas, so no Spark job is triggered."""

    spark: SparkSession
    folder: str

    @property
    def shipments(self) -> DataFrame:
        """Raw shipment reports, including duplicates and corrections."""
        return self.read("shipments")

    @property
    def weather(self) -> DataFrame:
        """Daily weather by city. Dates may be missing or duplicated."""
        return self.read("weather_daily")

    @property
    def responses(self) -> DataFrame:
        """Archived raw responses from the weather API."""
        return self.read("weather_responses")

    @property
    def shipment_lines(self) -> DataFrame:
        """Archived lines of the shipment files delivered to the drop zone."""
        return self.read("shipment_csv")

    @property
    def weather_lines(self) -> DataFrame:
        """Archived lines of the weather files delivered to the drop zone."""
        return self.read("weather_csv")

    @property
    def cities(self) -> DataFrame:
        """The cities to fetch weather for."""
        return self.read("cities")

    @property
    def routes(self) -> DataFrame:
        """The catalog of directed routes. For duplicate routes, the highest ID is the latest."""
        return self.read("routes")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
