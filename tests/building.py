"""Test data builders with simple defaults, so each test specifies only the fields it needs."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from haulcast.frames import create_dataframe
from haulcast.schemas import build_schema
from haulcast.sources.tables import INPUT_SCHEMAS
from tests.comparing import collect_rows

MONDAY = date(2024, 1, 1)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def timestamp_at(offset: int, hour: float = 8) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset, hours=hour)


def shipment(offset: int = 0, **overrides) -> dict:
    return {
        "shipment_id": "0000000a",
        "event_timestamp": timestamp_at(offset),
        "event_date": day(offset),
        "truck_id": "TRK-100",
        "origin": "Alder",
        "destination": "Birch",
        "route_difficulty_index": 3,
        "delay_minutes": 20,
        "landed_at": timestamp_at(offset, 12),
    } | overrides


def weather(
    offset: int = 0, rain: float | None = 0.0, wind: float | None = 0.0, **overrides
) -> dict:
    return {
        "city": "Alder",
        "weather_date": day(offset),
        "precipitation_mm": rain,
        "max_wind_kmh": wind,
        "max_temp_c": 20.0,
    } | overrides


def body(rain: Sequence, start_date: date = MONDAY, **overrides) -> str:
    """Build a weather response body with the given rain on consecutive days and zero wind."""
    daily = {
        "time": [
            str(start_date + timedelta(days=offset)) for offset in range(len(rain))
        ],
        "precipitation_sum": list(rain),
        "wind_speed_10m_max": [0] * len(rain),
        "temperature_2m_max": [20] * len(rain),
    }
    return json.dumps({"daily": daily | overrides})


def response(response_id: int, text: str | None, run: int = 0, **overrides) -> dict:
    return {
        "response_id": response_id,
        "run_date": day(run),
        "city": "Alder",
        "fetched_at": timestamp_at(run, 1),
        "status_code": 200,
        "body": text,
    } | overrides


def make_csv_lines(files: dict[str, Sequence[str]]) -> list[dict]:
    numbered_lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [line | {"line_id": line_id} for line_id, line in enumerate(numbered_lines)]


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet, leaving omitted ones empty, and return the directory."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema))
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def evaluate_column_function(
    spark: SparkSession, function: Callable, cases: Sequence, arg_type: DataType
) -> list:
    """Evaluate a column function for each case, given as one argument or a tuple of arguments."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    schema = build_schema(
        **{f"argument_{index}": arg_type for index in range(len(rows[0]))}
    )
    args_df = create_dataframe(spark, rows, schema).coalesce(1)
    return [
        value
        for (value,) in collect_rows(
            args_df.select(function(*map(F.col, schema.names)))
        )
    ]
