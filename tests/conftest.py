import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from haulcast.session import build_session
from haulcast.sources.lake import Lake
from tests import awkward_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # The test data spans a DST transition in this zone, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.haulcast.retryDelaySeconds": "0",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = spark.conf.getAll

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            spark.conf.set(name, value)

    yield set_options
    for name, value in spark.conf.getAll.items():
        if name not in original_conf:
            spark.conf.unset(name)
        elif value != original_conf[name]:
            spark.conf.set(name, original_conf[name])


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture
def lasting_lake(spark: SparkSession, configure: Callable, tmp_path: Path) -> Lake:
    """Return a lake whose root is set in the session config, so all jobs in a test share it."""
    configure({"spark.haulcast.lake.root": str(tmp_path / "lake")})
    return Lake.from_session(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a dataset of a few thousand realistic shipments."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a dataset ten times the sample size, for statistical accuracy tests."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stopped_at(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that makes ``owner.name`` fail after ``skip`` successful calls."""

    @contextmanager
    def inject_failure(owner: object, name: str, skip: int = 0) -> Iterator[None]:
        original = getattr(owner, name)
        call_counter = count()

        def call_or_fail(*args, **kwargs):
            if next(call_counter) >= skip:
                raise RuntimeError("stopped by the test")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(owner, name, call_or_fail)
            yield

    return inject_failure


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test writes as Parquet."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans
