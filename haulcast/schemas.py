"""Explicit schemas. Inference is off by default: an ID such as ``1234e005`` must stay a string."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema by appending nullable ``columns`` to the fields of ``base``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


BRONZE_SHIPMENTS_SCHEMA = build_schema(
    shipment_id=STRING,
    event_timestamp=TIMESTAMP_NTZ,
    event_date=DATE,
    truck_id=STRING,
    origin=STRING,
    destination=STRING,
    route_difficulty_index=INT,
    delay_minutes=INT,
)
SHIPMENTS_SCHEMA = build_schema(BRONZE_SHIPMENTS_SCHEMA, landed_at=TIMESTAMP_NTZ)
WEATHER_SCHEMA = build_schema(
    city=STRING,
    weather_date=DATE,
    precipitation_mm=DOUBLE,
    max_wind_kmh=DOUBLE,
    max_temp_c=DOUBLE,
)
WEATHER_HISTORY_SCHEMA = build_schema(
    WEATHER_SCHEMA, response_id=LONG, fetched_at=TIMESTAMP_NTZ
)
RESPONSES_SCHEMA = build_schema(
    response_id=LONG,
    run_date=DATE,
    city=STRING,
    fetched_at=TIMESTAMP_NTZ,
    status_code=INT,
    body=STRING,
)
LANDED_RESPONSES_SCHEMA = build_schema(RESPONSES_SCHEMA, attempt_no=INT)
CSV_LINES_SCHEMA = build_schema(
    line_id=LONG, file_name=STRING, line_no=INT, line_text=STRING
)
CITIES_SCHEMA = build_schema(city_id=LONG, city=STRING, lat=DOUBLE, lon=DOUBLE)
ROUTES_SCHEMA = build_schema(
    route_id=LONG, origin=STRING, destination=STRING, difficulty=INT
)
FACT_SCHEMA = build_schema(
    shipment_id=STRING,
    event_timestamp=TIMESTAMP_NTZ,
    truck_id=STRING,
    origin=STRING,
    destination=STRING,
    delay_minutes=INT,
    weather_severity_score=INT,
    route_difficulty_index=INT,
    delay_risk_score=DOUBLE,
)

WEATHER_MEASURES = ("precipitation_mm", "max_wind_kmh", "max_temp_c")

# Composite keys. shipment_id alone is not unique: unrelated trips can share an eight-digit ID.
CITY_DAY_KEYS = ("city", "weather_date")
ORIGIN_DAY_KEYS = ("origin", "event_date")
ROUTE_KEYS = ("origin", "destination")
TRIP_KEYS = ("shipment_id", "event_timestamp")
