"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from dealprism import files
from dealprism.functions.dates import timestamp_ntz_literal
from dealprism.streaming.job import StreamingJob


def replay(job: StreamingJob, inbox_dir: str, num_batches: int = 3) -> DataFrame:
    """Replay the job's feeds through `inbox_dir` in arrival-time batches and return its result.

    The job stops after each batch, before later ones are written, and resumes from its checkpoint
    for the next. The inbox must be empty to avoid ingesting rows twice.
    """
    if any(files.list_names(job.spark, f"{inbox_dir}/{feed}") for feed in job.feeds):
        raise FileExistsError(f"{inbox_dir} already holds deliveries")
    for period_filter in _build_arrival_period_filters(
        job.sources.table(job.feeds[0]), num_batches
    ):
        for feed in job.feeds:
            batch_df = job.sources.table(feed).filter(period_filter)
            batch_df.write.parquet(f"{inbox_dir}/{feed}", mode="append")
        job.catch_up(inbox_dir)
    return job.result()


def _build_arrival_period_filters(df: DataFrame, num_periods: int) -> list[Column]:
    """Build filters for contiguous `loaded_at` ranges of similar row count, covering all time."""
    quantiles = [i / num_periods for i in range(num_periods)]
    start_times = (
        df.agg(percentile_approx("loaded_at", quantiles, 100)).first()[0] or []
    )
    cutoff_filters = [
        col("loaded_at") >= timestamp_ntz_literal(start)
        for start in sorted(set(start_times))[1:]
    ]
    bounds = zip([lit(True), *cutoff_filters], [*cutoff_filters, lit(False)])
    return [
        at_or_after_start & ~at_or_after_end
        for at_or_after_start, at_or_after_end in bounds
    ]
