"""Apply Python functions to a text column in size-bounded Arrow batches.

Texts are passed as UTF-8 bytes, with nulls as empty bytes. A batch holds about ``batch_bytes`` of
text. Texts are never split, so the last one may push a batch over the limit. Results are returned
in columnar form, with one sequence per field.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20

Columns = Sequence[Sequence]


def utf8_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(col_name).cast("binary"), F.lit(b"")).alias(col_name)


def text_digest() -> Column:
    """Return the ``digest`` used to match identical texts: SHA-256 truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(utf8_bytes(), 256), 1, 32)).alias("digest")


def with_text_fields(
    docs: DataFrame,
    schema_ddl: str,
    func: Callable[..., Columns],
    also: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by calling ``func(texts, *also)`` on each batch.

    Columns with the same names are replaced. Other columns stay in the JVM, and no shuffle occurs.
    """
    output_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute_text_fields(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrow_batch in arrow_batches:
            for batch in _split_batches(arrow_batch.flatten(), batch_bytes):
                yield _to_record_batch(func(*batch), arrow_schema).to_struct_array()

    # The generator blocks predicate pushdown, so a downstream filter cannot run the UDF twice.
    temp_col = f"_{uuid.uuid4().hex}"
    result_df = docs.withColumn(
        temp_col, compute_text_fields(F.struct(utf8_bytes(), *also))
    ).drop(*output_schema.names)
    return result_df.select("*", F.inline(F.array(temp_col))).drop(temp_col)


def make_batch_function(row_func: Callable[..., tuple]) -> Callable[..., Columns]:
    """Wrap a row-wise function so that it operates on columnar batches."""
    return lambda *columns: list(zip(*map(row_func, *columns)))


def map_texts(
    docs: DataFrame,
    schema_ddl: str,
    func: Callable[[Iterator[Columns]], Iterable[Columns]],
    also: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's ``(texts, *also)`` batches to get ``schema_ddl`` rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = (
            batch
            for arrow_batch in arrow_batches
            for batch in _split_batches(arrow_batch.columns, batch_bytes)
        )
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(batches)
            if len(columns)
        )

    return docs.select(utf8_bytes(), *also).mapInArrow(process_partition, schema_ddl)


def map_text_groups(
    docs: DataFrame,
    key: str,
    schema_ddl: str,
    func: Callable[[list[list[tuple]]], Iterable[tuple]],
    also: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups to get ``schema_ddl`` rows.

    A group is the list of ``(text, *also)`` rows sharing a ``key``; the caller must bound its size.
    Small groups are batched to avoid the overhead of a call and an Arrow stream per group.
    """

    def process_partition(batches: Iterator[Columns]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch))
        groups, buffered_bytes = [], 0
        for _, group_rows in groupby(rows, itemgetter(-1)):
            if buffered_bytes >= batch_bytes:
                yield list(zip(*func(groups)))
                groups, buffered_bytes = [], 0
            groups.append([row[:-1] for row in group_rows])
            buffered_bytes += sum(len(row[0]) + 1 for row in groups[-1])
        if groups:
            yield list(zip(*func(groups)))

    return map_texts(
        docs.repartition(key).sortWithinPartitions(key),
        schema_ddl,
        process_partition,
        [*also, key],
    )


def _split_batches(columns: Sequence[pa.Array], batch_bytes: int) -> Iterator[Columns]:
    text_sizes = pc.binary_length(columns[0]).to_numpy() + 1
    batch_starts = np.flatnonzero(
        np.diff((np.cumsum(text_sizes) - text_sizes) // batch_bytes, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(text_sizes)]):
        yield [column[start:end].to_pylist() for column in columns]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
