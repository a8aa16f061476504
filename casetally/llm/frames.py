"""DataFrame helpers shared by the corpus operators."""

import itertools
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetally.session import default_settings
from casetally.storage.workspace import materialize, resolve_output_folder

# Key for joining results back to their documents. The text hash distinguishes rows that share an id.
DOCUMENT_KEY = ["doc", "version"]

# Shuffle files can be as large as the corpus and are no longer needed once the result is in the shared folder.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
_BATCH_ROWS = 4096
_BATCH_BYTES = 4 << 20


def document_key() -> list[Column]:
    """Return the column expressions for :data:`DOCUMENT_KEY`. A null ``doc_id`` sorts first."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"),
        F.hash("text").alias("version"),
    ]


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as compressed Parquet and read it back. Intended for long, narrow tables."""
    spark = df.sparkSession
    path = resolve_output_folder(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a checkpoint in the shared folder."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # A DataFrame reads the cleanup setting at creation rather than at execution, so create a new one here.
        return materialize(df.select("*"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any existing columns with the same names."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def left_join_null_safe(
    df: DataFrame, key: Sequence[Column], right_df: DataFrame
) -> DataFrame:
    """Left-join ``right_df`` by null-safe equality of its leading columns with ``key``, adding its other columns."""
    key_names = right_df.columns[: len(key)]
    value_names = right_df.columns[len(key) :]
    left_key, right_key, payload = (
        unique_column_name(df, name) for name in ("own_key", "key", "found")
    )
    # Project the join key so it is evaluated once per row rather than in every comparison of the join's sort.
    keyed_df = df.withColumn(
        left_key,
        F.struct(*[column.alias(name) for column, name in zip(key, key_names)]),
    )
    packed_df = right_df.select(
        F.struct(*key_names).alias(right_key), F.struct(*value_names).alias(payload)
    )
    conditions = [
        F.col(left_key)[name].eqNullSafe(F.col(right_key)[name]) for name in key_names
    ]
    return with_struct_fields(
        keyed_df.join(packed_df, conditions, "left"), F.col(payload)
    ).drop(left_key, right_key, payload)


def batch_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an iterator Arrow UDF, marked nondeterministic so that Spark does not evaluate it again in a filter."""
    return F.arrow_udf(func, return_type).asNondeterministic()


def map_rows(
    df: DataFrame, func: Callable[[Iterator], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as named tuples, using small Arrow batches for input and output."""
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        row_type = namedtuple("Row", column_names)
        for batch in batches:
            for offset in range(0, batch.num_rows, 256):
                yield from map(
                    row_type,
                    *(column.to_pylist() for column in batch.slice(offset, 256).columns)
                )

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*rows), arrow_schema.types)
            ],
            arrow_schema,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (bytes, str, list))
            )
            if len(buffer) >= _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_partition, schema)


def map_consecutive_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group of consecutive rows with equal keys through ``func``, without a shuffle."""
    get_key = attrgetter(*keys)

    def process_groups(rows: Iterator) -> Iterator[tuple]:
        for _, group in itertools.groupby(rows, get_key):
            yield from func(group)

    return map_rows(df, process_groups, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    func: Callable[[Iterator], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``func``. A group is only held in memory if ``func`` buffers it."""
    return map_consecutive_groups(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by), keys, func, schema
    )
