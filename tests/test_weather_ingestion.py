"""Tests for fetching, validating and ingesting weather data. All responses are synthetic."""

import io
import json
import threading
import time
import urllib.error
import urllib.request
import uuid

import pytest

from haulcast.operators import readings
from haulcast.schemas import CITIES_SCHEMA, RESPONSES_SCHEMA
from haulcast.sources.weather_service import (
    WeatherService,
    fetch_weather,
    http_transport,
)
from tests.building import timestamp_at, body, day, response, table
from tests.comparing import assert_same_rows

VALID_BODY = body([1.5, None])
BODIES_BY_OUTCOME = {
    "ok": [
        VALID_BODY,
        f" \n{json.dumps(json.loads(VALID_BODY), indent=2, sort_keys=True)}\t",
        body([1], wind_speed_10m_max=[2, "surplus", {"a": 1}]),
        body([1e2, 10**30]),
        VALID_BODY[:-1] + ', "end_of_body": 5, "unreadable": "x", "items": 1}',
    ],
    "empty": ["{}", '{"daily": {}}', body([]), body([], precipitation_sum="none")],
    "invalid_json": [
        None,
        "",
        "null",
        '""',
        "12",
        "[]",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        VALID_BODY + "}",
        VALID_BODY + VALID_BODY,
        f"{VALID_BODY},{VALID_BODY}",
        VALID_BODY + "]}",
        VALID_BODY + ',{"end_of_body":"reached"}]} junk',
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("1.5", "NaN"),
        VALID_BODY.replace("1.5", "01.5"),
        "<html>Bad gateway</html>",
    ],
    "malformed": [
        '{"daily": null}',
        '{"daily": []}',
        '{"daily": ""}',
        body([1], time=None),
        body([1], time="2024-01-01"),
        body([1], time=[None]),
        body([1], time=[20240101]),
        body([1], time=["2024-1-1"]),
        body([1], time=["2024-02-30"]),
        body([1, 2], time=["2024-01-01"] * 2),
        body(["1.5"]),
        body(["NaN"]),
        body([True]),
        body([[1]]),
        body([1, 2], temperature_2m_max=[1]),
        body([1], wind_speed_10m_max=None),
    ],
}


@pytest.mark.parametrize("outcome", BODIES_BY_OUTCOME)
def test_response_bodies_are_classified(spark, outcome):
    responses_df = table(
        spark, RESPONSES_SCHEMA, map(response, range(100), BODIES_BY_OUTCOME[outcome])
    )
    parsed_df = readings.parse_responses(responses_df).select("body", "outcome")
    assert_same_rows(
        parsed_df, [(text, outcome) for text in BODIES_BY_OUTCOME[outcome]]
    )


def test_nulls_are_filled_without_shifting_later_days(spark):
    response_row = response(1, body([None, 7], wind_speed_10m_max=[None, 3, "surplus"]))
    readings_df = readings.extract_weather_readings(
        table(spark, RESPONSES_SCHEMA, [response_row, response_row])
    )
    assert_same_rows(
        readings_df.select(
            "weather_date", "precipitation_mm", "max_wind_kmh", "filled_values"
        ),
        [(day(0), 0.0, 0.0, 2), (day(1), 7.0, 3.0, 0)],
    )


def test_request_concurrency_is_bounded(spark):
    in_flight = set()

    def fake_transport(url, timeout):
        in_flight.add(threading.get_ident())
        time.sleep(0.02)
        concurrency = len(in_flight)
        in_flight.discard(threading.get_ident())
        return 200, str(concurrency)

    cities = [{"city_id": n, "city": str(n), "lat": 1.0, "lon": 2.0} for n in range(40)]
    service = WeatherService(
        "https://weather.invalid", 2, requests_per_task=3, transport=fake_transport
    )
    responses_df = fetch_weather(table(spark, CITIES_SCHEMA, cities), service, day(0))
    assert responses_df.rdd.getNumPartitions() == 2
    assert max(int(row.body) for row in responses_df.collect()) == 3


def test_http_error_returns_status_and_body_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        assert timeout == 5
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_transport()("https://weather.invalid", 5) == (429, "later")


def test_service_url_must_be_configured(spark, configure):
    with pytest.raises(RuntimeError, match="weather.url"):
        WeatherService.from_session(spark)
    configure({"spark.haulcast.weather.url": "https://a.invalid"})
    configure({"spark.haulcast.weather.tasks": "3"})
    assert WeatherService.from_session(spark) == WeatherService(
        "https://a.invalid", tasks=3
    )
