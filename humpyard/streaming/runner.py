"""Run a batch job on each micro-batch of a stream.

State is kept in warehouse tables rather than Spark's state store. Corrections can arrive
arbitrarily late, so no watermark could expire state and the store would grow to the size of the
warehouse. Every job is idempotent, so a batch can safely be replayed after a failure.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that checkpoints to and resumes from ``checkpoint_dir``.

    With a ``trigger_interval`` such as "5 minutes", the query keeps running. Otherwise it processes
    the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: batch_fn(batch_df))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
