"""Read and write helpers for plain Parquet tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Codec for fact-grain tables, which it compresses better than Spark's default.
DENSE_CODEC = "zstd"


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table, inferring the schema from its files unless one is given."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def write_parquet(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Overwrite a table's data and schema, even if ``df`` is empty, and return the stored table."""
    df.write.mode("overwrite").parquet(path, compression=codec)
    return scan_parquet(df.sparkSession, path, df.schema)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    rows_per_file: int | None = None,
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.partitionBy(*partition_cols).parquet(path)


class ValidationResult(NamedTuple):
    """Stored rows after validation. Each is in exactly one of ``accepted`` and ``quarantined``."""

    all_rows: DataFrame
    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, path: str, is_faulty: Column
) -> ValidationResult:
    """Overwrite the ``verdict=accepted`` and ``verdict=quarantined`` partitions under ``path``.

    A single write produces both, so validation runs once and the two stay consistent.
    """
    labeled_df = df.withColumn(
        "verdict", F.when(is_faulty, "quarantined").otherwise("accepted")
    )
    labeled_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path, partitionBy="verdict")
    stored_df = scan_parquet(df.sparkSession, path, labeled_df.schema)
    return ValidationResult(
        all_rows=stored_df.drop("verdict"),
        accepted=stored_df.filter(F.col("verdict") == "accepted").drop("verdict"),
        quarantined=stored_df.filter(F.col("verdict") == "quarantined").drop("verdict"),
    )
