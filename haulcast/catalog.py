"""Registry of jobs and the reference SQL that defines their expected output."""

import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = {
    "haulcast.plans": (
        "ingestion",
        "publishing",
        "refresh",
        "incremental",
        "scoring",
        "validation",
        "quality",
        "reporting",
        "learning",
    ),
    "haulcast.streaming": ("ingestion", "scoring", "monitoring"),
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def jobs() -> dict[str, Job]:
    """Return all jobs that take ``(spark, data_dir)``, keyed by name."""
    modules = [
        import_module(f"{package}.{name}")
        for package, names in _JOB_MODULES.items()
        for name in names
    ]
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


def load_sql_definitions() -> dict[str, str]:
    """Load each job's reference DuckDB query over the input tables, keyed by job name.

    The queries favor readability over speed. Tests compare each job's output with its query's.
    """
    return {
        file.name.removesuffix(".sql"): with_shared_relations(
            file.read_text(encoding="utf-8")
        )
        for package in _JOB_MODULES
        for file in sorted((resources.files(package) / "sql").iterdir(), key=str)
        if file.name.endswith(".sql")
    }


def with_shared_relations(query: str) -> str:
    """Prepend a CTE for each ``plans/sql/shared`` file listed in the query's ``-- uses:`` line."""
    shared_dir = resources.files("haulcast.plans") / "sql" / "shared"
    ctes = [
        f"{name} AS (\n{with_shared_relations((shared_dir / f'{name}.sql').read_text('utf-8'))})"
        for line in _USES_PATTERN.findall(query)
        for name in line.split(", ")
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n" if ctes else query
