"""Replay a stored table as a stream to test a streaming job against historical data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from humpyard.scratch import Scratch
from humpyard.session import write_partitioned
from humpyard.sources.filesystem import FileSystem


def replay(
    df: DataFrame,
    start_query: Callable[[str, str], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Stream all rows of ``df``, unchanged and out of order, in ``num_batches`` random batches.

    ``start_query(input_dir, checkpoint_dir)`` must start a query that processes the data available
    in ``input_dir`` and then stops. It is called once per batch, so every batch after the first
    also restarts from the checkpoint.
    """
    spark = df.sparkSession
    with Scratch(spark) as scratch:
        pending_dir = scratch.path("waiting")
        checkpoint_dir = scratch.path("progress")
        input_dir = f"{scratch.path('arrived')}.parquet"
        fs = FileSystem(spark, input_dir)
        fs.make_folder(input_dir)
        batched_df = df.selectExpr(
            "*", f"CAST(rand(0) * {num_batches} AS INT) AS arrival"
        )
        write_partitioned(batched_df, "arrival", pending_dir)
        for partition in fs.names(f"{pending_dir}/arrival=*"):
            if not fs.rename(
                f"{pending_dir}/{partition}",
                f"{input_dir}/{partition.replace('=', '-')}",
            ):
                raise OSError(
                    f"could not move {partition} from {pending_dir} to {input_dir}"
                )
            start_query(input_dir, checkpoint_dir).awaitTermination()
