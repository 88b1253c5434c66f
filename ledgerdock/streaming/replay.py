"""Replay historical data through a streaming job to backfill its tables or test a restart."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from ledgerdock.runtime.storage import Storage
from ledgerdock.runtime.workspace import new_scratch_path
from ledgerdock.streaming.job import StreamJob, starting_with

REPLAY_BATCHES = 3

Arrival = Callable[[], None]


def replay_table(
    job: StreamJob, df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> None:
    """Stream every row of a table through the job, batched in storage order."""
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "feed")
    staging_dir = f"{scratch_dir}/staged"
    source_dir = f"{scratch_dir}/watched"
    indexed_df = df.withColumn("position", monotonically_increasing_id())
    bounds = indexed_df.approxQuantile(
        "position", [n / num_batches for n in range(1, num_batches)], 0.01
    )
    batch_no = sum(((col("position") > bound).cast("int") for bound in bounds), lit(0))
    batched_df = indexed_df.select(*df.columns, batch_no.alias("batch_no"))
    # Allow more concurrent writers than batches, or each task would sort all its rows by batch.
    with starting_with(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)}
    ):
        batched_df.write.parquet(staging_dir, partitionBy="batch_no")
    storage = Storage(spark, scratch_dir)
    storage.make_folder(source_dir)
    arrivals = [
        partial(
            storage.rename, f"{staging_dir}/batch_no={index}", f"{source_dir}/{index}"
        )
        for index in range(num_batches)
        if storage.exists(f"{staging_dir}/batch_no={index}")
    ]
    stream_df = spark.readStream.schema(df.schema).parquet(
        source_dir, recursiveFileLookup=True
    )
    run_with_restart(partial(job.start, stream_df), arrivals)


def run_with_restart(
    start_query: Callable[[], StreamingQuery], arrivals: Sequence[Arrival]
) -> None:
    """Process arrivals one at a time, restarting the query from its checkpoint halfway through."""
    midpoint = (len(arrivals) + 1) // 2
    for publish_first, *remaining in filter(
        None, (arrivals[:midpoint], arrivals[midpoint:])
    ):
        publish_first()
        query = start_query()
        try:
            query.processAllAvailable()
            for publish in remaining:
                publish()
                query.processAllAvailable()
        finally:
            query.stop()
