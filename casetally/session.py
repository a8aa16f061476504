"""SparkSession setup and helpers."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")


def local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Create a local SparkSession tuned for small inputs, which produce many short stages."""
    settings = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        "spark.sql.session.timeZone": "UTC",
        # Parallelize across all cores, even for inputs of a few megabytes.
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Generate less code and cache it across queries, since compilation takes longer than execution.
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.sql.codegen.useIdInClassName": False,
        "spark.sql.codegen.aggregate.map.twolevel.enabled": False,
        # Avoid zeroing a large memory page per task and capturing the call site of every expression.
        "spark.buffer.pageSize": "2m",
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("casetally")
    return builder.config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_file_listing_config(spark: SparkSession) -> dict[str, int]:
    """Return settings that stop Spark from launching one task per path when listing many paths."""
    if is_local(spark):
        return {"spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000}
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow so that the query planner knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
