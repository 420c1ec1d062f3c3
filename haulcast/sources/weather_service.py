"""Fetch daily weather for many cities over HTTP from Spark tasks."""

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.weather_api import DEFAULT_TIME_ZONE, weather_request_path
from haulcast.schemas import RESPONSES_SCHEMA
from haulcast.session import SETTINGS_PREFIX, get_setting

# Takes a URL and a timeout in seconds; returns (status, body), or raises if there is no response.
Transport = Callable[[str, float], tuple[int, str]]


def http_transport() -> Transport:
    """Return an HTTP GET function, nested so that it is pickled by value for the executors."""

    def get(url: str, timeout: float) -> tuple[int, str]:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")

    return get


@dataclass(frozen=True)
class WeatherService:
    """Connection settings and concurrency limits for the weather service.

    At most ``tasks * requests_per_task`` requests run concurrently, regardless of cluster size.
    """

    base_url: str
    tasks: int = 8
    requests_per_task: int = 4
    timeout_seconds: float = 30.0
    time_zone: str = DEFAULT_TIME_ZONE
    chunk_requests: int = 2_000
    transport: Transport | None = None

    @classmethod
    def from_session(cls, spark: SparkSession) -> "WeatherService":
        """The service described by the ``spark.haulcast.weather.*`` settings."""
        base_url = get_setting(spark, "weather.url")
        if not base_url:
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}weather.url to the weather service's address"
            )
        return cls(
            base_url,
            int(get_setting(spark, "weather.tasks") or cls.tasks),
            int(get_setting(spark, "weather.requestsPerTask") or cls.requests_per_task),
            float(get_setting(spark, "weather.timeoutSeconds") or cls.timeout_seconds),
            get_setting(spark, "weather.timeZone", cls.time_zone),
            int(get_setting(spark, "weather.chunkRequests") or cls.chunk_requests),
        )

    def today(self) -> date:
        """Return the current date in the service's time zone."""
        return datetime.now(ZoneInfo(self.time_zone)).date()


def build_weather_requests(
    cities_df: DataFrame, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Build each city's ``request_path``, covering the past 30 days and today's forecast."""
    path = weather_request_path(F.col("lat"), F.col("lon"), time_zone=time_zone)
    return cities_df.select("city_id", "city", path.alias("request_path"))


def fetch_weather(
    cities_df: DataFrame, service: WeatherService, run_date: date, attempt_id: str = ""
) -> DataFrame:
    """Fetch one raw response per city, with a null status if no response was received.

    Every action on the result resends the requests, so materialize it before use. Each fetch for
    a run date needs a unique ``attempt_id``, because the response ids are derived from it.
    """
    transport = service.transport or http_transport()
    timeout = service.timeout_seconds
    threads = service.requests_per_task
    zone = service.time_zone

    def fetch_url(url: str | None) -> tuple[datetime, int | None, str | None]:
        fetched_at = datetime.now(ZoneInfo(zone)).replace(tzinfo=None)
        try:
            status, body = transport(url, timeout) if url else (None, None)
        except (OSError, http.client.HTTPException):
            status, body = None, None
        return fetched_at, status, body

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(threads) as pool:
            for pdf in batches:
                responses_pdf = pd.DataFrame(
                    pool.map(fetch_url, pdf.pop("url")),
                    columns=["fetched_at", "status_code", "body"],
                )
                yield pdf.join(responses_pdf.astype({"status_code": "Int32"}))

    requests_df = build_weather_requests(cities_df, zone).select(
        F.xxhash64(F.lit(run_date), F.lit(attempt_id), "city_id").alias("response_id"),
        F.lit(run_date).alias("run_date"),
        "city",
        F.concat(F.lit(service.base_url.rstrip("/")), "request_path").alias("url"),
    )
    return requests_df.repartition(service.tasks, "response_id").mapInPandas(
        fetch_partition, RESPONSES_SCHEMA
    )
