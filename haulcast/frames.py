"""Small DataFrame utilities."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def aggregate_scalar(rows: DataFrame, agg_expr: Column) -> Any:
    """Evaluate a single aggregate over all ``rows`` and return its value."""
    return rows.agg(agg_expr).first()[0]


def compute_fingerprint(rows: DataFrame) -> str:
    """Compute a content fingerprint that is independent of row order and file layout."""
    null_flags = [F.isnull(name) for name in rows.columns]
    row_hash = F.xxhash64(*rows.columns, *null_flags)
    row_count, hash_sum = rows.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).where(F.lit(False)).select(*columns)


def with_expensive_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` so that each is evaluated once per row.

    With ``withColumns``, predicate pushdown inlines the whole expression at every reference in a
    downstream filter, which can parse a JSON body a dozen times. Filters on a generator's output
    are not pushed down, so a single-row generator serves as an optimization barrier.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.withColumn("_values", values).select(
        *rows.columns, F.inline(F.array("_values"))
    )
