"""Replay historical data through a streaming job to backfill its table."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.operators.combining import union_all
from casetally.session import run_concurrently
from casetally.storage.files import exists
from casetally.storage.sinks import write_table
from casetally.streaming.job import StreamJob, read_table_stream

NUM_BATCHES = 3


def build_batch_filters(
    tables: list[DataFrame], arrival: Column, num_batches: int
) -> list[Column]:
    """Return filters that split rows into consecutive, equal-width ranges of ``arrival``, a non-null integer."""
    arrivals_df = union_all(
        *[table.select(arrival.alias("arrival")) for table in tables]
    )
    min_arrival, max_arrival = arrivals_df.agg(
        F.zeroifnull(F.min("arrival")), F.zeroifnull(F.max("arrival"))
    ).first()
    bounds = [
        min_arrival + (max_arrival - min_arrival + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        arrival.between(start, next_start - 1)
        for start, next_start in zip(bounds, bounds[1:])
    ]


def _write_batch_if_absent(rows: DataFrame, folder: str) -> None:
    if not exists(f"{folder}/_SUCCESS"):
        write_table(rows, folder)


def replay(
    tables: Mapping[str, DataFrame],
    arrival: Column,
    job_factory: Callable[..., StreamJob],
    output: str,
    num_batches: int = NUM_BATCHES,
) -> DataFrame:
    """Write tables to input directories under ``output`` in ``arrival`` order, and return the job's final table.

    ``job_factory`` is called with one stream per table, followed by ``output``. The job is stopped after each batch
    and resumed from its checkpoint for the next. Rerunning a replay does not deliver any batch twice.
    """
    spark = next(iter(tables.values())).sparkSession
    input_dirs = {name: f"{output}/inbox/{name}" for name in tables}
    for batch_id, batch_filter in enumerate(
        build_batch_filters(list(tables.values()), arrival, num_batches)
    ):
        # After a failure, the last batch started may be partially written. The job must not run until it is complete.
        if any(
            exists(f"{input_dir}/{batch_id + 1}") for input_dir in input_dirs.values()
        ):
            continue
        write_tasks = [
            partial(
                _write_batch_if_absent,
                tables[name].filter(batch_filter),
                f"{input_dirs[name]}/{batch_id}",
            )
            for name in tables
        ]
        run_concurrently(spark, *write_tasks)
        streams = [
            read_table_stream(spark, input_dir, name)
            for name, input_dir in input_dirs.items()
        ]
        result_df = job_factory(*streams, output).catch_up()
    return result_df
