"""Spark session creation and access to haulcast configuration."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS_PREFIX = "spark.haulcast."

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let iterative and streaming jobs reuse compiled code across repeated stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile methods above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_OVERRIDE_LOCK = RLock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended defaults. Job results do not depend on them.

    Sets the JVM default time zone to UTC, because JDBC uses it to convert timestamps.
    """
    builder = SparkSession.builder.appName("haulcast").config(
        map={**_DEFAULTS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    timezone_class = spark._jvm.java.util.TimeZone
    timezone_class.setDefault(timezone_class.getTimeZone("UTC"))
    return spark


def get_setting(
    spark: SparkSession, name: str, default: str | None = None
) -> str | None:
    """The session's value for ``spark.haulcast.<name>``."""
    return spark.conf.get(SETTINGS_PREFIX + name, default)


@contextmanager
def overriding(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. Meant for short blocks, such as starting a stream."""
    with _OVERRIDE_LOCK:
        original_conf = {name: spark.conf.get(name) for name in options}
        try:
            for name, value in options.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)


def map_concurrently(
    spark: SparkSession, action: Callable, *iterables: Iterable
) -> list:
    """Like ``map``, but run a few independent Spark actions concurrently in a thread pool."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in zip(*iterables)
        ]
        return [future.result() for future in futures]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, without separate executors."""
    return spark.sparkContext.master.split("[")[0] == "local"
