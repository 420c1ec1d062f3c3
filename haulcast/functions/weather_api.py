"""Request building and JSON response parsing for the weather API."""

import math
from urllib.parse import urlencode

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from haulcast.functions.numbers import plain_decimal
from haulcast.schemas import DOUBLE, STRING, build_schema

FORECAST_PATH = "/v1/forecast"
DEFAULT_TIME_ZONE = "Africa/Casablanca"
# Maps each daily measure's column name to its API field name.
API_MEASURE_FIELDS = {
    "precipitation_mm": "precipitation_sum",
    "max_wind_kmh": "wind_speed_10m_max",
    "max_temp_c": "temperature_2m_max",
}

DAILY_SCHEMA = build_schema(
    time=ArrayType(STRING),
    **dict.fromkeys(API_MEASURE_FIELDS.values(), ArrayType(DOUBLE)),
)
_DAILY_VARIANT_SCHEMA = build_schema(**dict.fromkeys(DAILY_SCHEMA.names, VariantType()))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def weather_request_path(
    lat: Column,
    lon: Column,
    past_days: int = 30,
    forecast_days: int = 1,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> Column:
    """Build a daily weather request's path and query string; null for non-finite coordinates."""
    static_params = {
        "past_days": past_days,
        "forecast_days": forecast_days,
        "daily": ",".join(API_MEASURE_FIELDS.values()),
        "timezone": time_zone,
    }
    return F.concat(
        F.lit(f"{FORECAST_PATH}?latitude="),
        plain_decimal(lat),
        F.lit("&longitude="),
        plain_decimal(lon),
        F.lit("&" + urlencode(static_params, safe=",")),
    )


def parse_weather_json(body: Column) -> Column:
    """Parse a response's ``daily`` arrays into a struct matching ``DAILY_SCHEMA``.

    * The struct is null unless the body is exactly one JSON object.
    * ``time`` is empty if it or ``daily`` is missing, and null if either has the wrong type.
    * A measure is null unless it is an array. An element that is neither a number nor null becomes
      NaN, which cannot occur in valid JSON.

    Nearly all bodies match the schema. Only those that don't are reparsed element by element.
    """
    typed_daily = _parse_object(body, build_schema(daily=DAILY_SCHEMA))["daily"]
    daily_with_time = F.get(
        F.filter(F.array(typed_daily), lambda daily: daily["time"].isNotNull()), 0
    )
    is_object = _parse_object(body, build_schema()).isNotNull()
    return F.coalesce(
        daily_with_time, F.when(is_object, _parse_daily_elementwise(body))
    )


def _parse_object(body: Column, schema: StructType) -> Column:
    """Parse the body into a struct; null unless it is exactly one JSON object matching the schema.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped
    in an array and followed by a sentinel, which parses as the second element only if nothing lies
    between them. The sentinel holds the body's digest, so the body cannot forge it.
    """
    item_schema = build_schema(schema, end_of_body=STRING)
    digest = F.md5(body)
    parsed = F.from_json(
        F.concat(
            F.lit('{"items":['), body, F.lit(',{"end_of_body":"'), digest, F.lit('"}]}')
        ),
        build_schema(items=ArrayType(item_schema), unreadable=STRING),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_body(wrapper: Column) -> Column:
        items = wrapper["items"]
        has_valid_sentinel = (F.size(items) == 2) & (
            F.get(items, 1)["end_of_body"] == digest
        )
        return F.when(
            wrapper["unreadable"].isNull() & has_valid_sentinel, F.get(items, 0)
        )

    return F.get(F.transform(F.array(parsed), unwrap_body), 0)


def _parse_daily_elementwise(body: Column) -> Column:
    daily = F.from_json(
        body, build_schema(daily=_DAILY_VARIANT_SCHEMA), _STRICT_JSON_OPTIONS
    )["daily"]
    daily_has_wrong_type = daily.isNull() & F.array_contains(
        F.json_object_keys(body), "daily"
    )
    time = (
        F.when(daily_has_wrong_type, None)
        .when(daily["time"].isNull(), F.array())
        .otherwise(daily["time"].try_cast("array<string>"))
    )
    measures = [
        F.transform(daily[name].try_cast("array<variant>"), _number_or_nan).alias(name)
        for name in API_MEASURE_FIELDS.values()
    ]
    return F.struct(time.alias("time"), *measures)


def _number_or_nan(element: Column) -> Column:
    has_wrong_type = ~F.schema_of_variant(element).rlike(
        "^(VOID|BIGINT|DECIMAL|DOUBLE)"
    )
    return F.when(has_wrong_type, math.nan).otherwise(element.try_cast("double"))
