"""Streaming aggregations that deduplicate rows no matter how late a duplicate arrives.

A watermark cannot be used to expire rows, so Spark's state store would grow into a copy of the feed. Instead, each
counted row is appended to a table as a 32-byte digest plus the few columns needed for aggregation. A micro-batch reads
that table only for the dates it contains. Digests do not compress, so a single shuffle is used to deduplicate both
within the batch and against previously seen rows.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.calendar import year_month
from casetally.functions.predicates import is_in_large_list
from casetally.operators.combining import union_all
from casetally.operators.evaluation import aggregate_after_repartition
from casetally.storage.stored_table import StoredTable
from casetally.streaming.job import StreamJob, each_batch


def row_digest(rows: DataFrame) -> Column:
    """Return a SHA-256 digest of all columns in ``rows``, for identifying exact duplicates."""

    def normalize_column(name: str, dtype: str) -> Column:
        # JSON serialisation would reduce timestamps to millisecond precision and distinguish -0.0 from 0.0.
        normalized_by_type = {
            "timestamp": F.unix_micros(name),
            "double": F.col(name) + 0.0,
        }
        return normalized_by_type.get(dtype, F.col(name)).alias(name)

    row_json = F.to_json(
        F.struct(*[normalize_column(name, dtype) for name, dtype in rows.dtypes])
    )
    return F.unhex(F.sha2(row_json, 256))


def _count_rows_per_day(rows: DataFrame) -> dict[date, int]:
    return dict(rows.groupBy("report_date").count().collect())


def _select_new_rows(
    incoming_df: DataFrame, known: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Deduplicate ``incoming_df`` and drop the rows already present in ``known``."""

    def mark_known(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*incoming_df.columns).agg(F.bool_or("known").alias("known"))

    combined_df = union_all(incoming_df, known.withColumn("known", F.lit(True)))
    return (
        aggregate_after_repartition(combined_df, keys, row_count, mark_known)
        .filter(F.isnull("known"))
        .drop("known")
    )


def create_dedup_aggregation_job(
    rows: DataFrame,
    digest: Column,
    keys: Sequence[str],
    value_cols: Sequence[str],
    aggregate_fn: Callable[..., DataFrame],
    output: str,
    delete: Column | None = None,
) -> StreamJob:
    """Create a job that aggregates distinct rows into ``<output>/table`` by ``keys``, which must include the date.

    Rows are deduplicated on ``digest`` (see :func:`row_digest`). ``aggregate_fn`` receives a DataFrame with ``keys``
    and ``value_cols``, followed by any extra aggregate expressions to include in its result. Aggregated rows matching
    ``delete`` are removed from the table.

    Each micro-batch recomputes the aggregates for keys that have new rows. Those rows are committed to
    ``<output>/counted`` only after their aggregates are merged, so a batch can be retried after a failure at any point.
    """

    # Adding the digest to the stream itself would recompute it on every pass over a batch, even when it is unused.
    def select_with_digest(df: DataFrame) -> DataFrame:
        return df.select(*keys, *value_cols, digest.alias("digest"))

    spark = rows.sparkSession
    series_keys = [key for key in keys if key != "report_date"]
    dedup_table = StoredTable(
        spark, f"{output}/counted", select_with_digest(rows).schema.toNullable().toDDL()
    )
    schema = aggregate_fn(select_with_digest(rows)).schema.toNullable().toDDL()
    table = StoredTable(
        spark, f"{output}/table", schema, year_month("report_date"), series_keys
    )

    def process_batch(batch_df: DataFrame) -> None:
        counts_by_date = _count_rows_per_day(batch_df)
        known_df = dedup_table.read().filter(
            is_in_large_list("report_date", counts_by_date)
        )
        row_count = sum(counts_by_date.values()) + known_df.count()

        def merge_aggregates(new_df: DataFrame) -> None:
            combined_df = union_all(
                known_df.withColumn("is_new", F.lit(False)),
                new_df.withColumn("is_new", F.lit(True)),
            )
            aggregated_df = aggregate_fn(
                combined_df, F.bool_or("is_new").alias("has_new_rows")
            )
            table.merge(
                aggregated_df.filter("has_new_rows").drop("has_new_rows"), keys, delete
            )

        new_rows_df = _select_new_rows(
            select_with_digest(batch_df), known_df, keys, row_count
        )
        dedup_table.append(
            new_rows_df, rebalance=False, before_publishing=merge_aggregates
        )

    return StreamJob(table, (each_batch(rows, process_batch, output),))
