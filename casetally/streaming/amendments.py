"""The streaming job for corrections."""

from dataclasses import replace

from pyspark.sql import DataFrame

from casetally.functions.calendar import year_month
from casetally.names import STATE_DAY_KEY
from casetally.plans.corrections import get_active_overrides, rejected_corrections
from casetally.streaming.job import StreamJob, create_upsert_job


def keep_overrides(corrections: DataFrame, output: str) -> StreamJob:
    """Maintain the active overrides for each state and day, handling duplicate and out-of-order corrections.

    Streaming state per key is small and does not grow with the number of corrections. Corrections with an
    incomplete key are written to the Parquet table ``<output>/rejected``.
    """
    overrides_df = get_active_overrides(corrections).drop("ever_withdrawn")
    job = create_upsert_job(
        overrides_df, STATE_DAY_KEY, year_month("report_date"), output
    )
    rejected_writer = (
        rejected_corrections(corrections)
        .writeStream.format("parquet")
        .options(
            path=f"{output}/rejected",
            checkpointLocation=f"{output}/rejected_checkpoint",
        )
    )
    return replace(job, writers=(*job.writers, rejected_writer))
