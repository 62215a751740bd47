"""Run streaming queries as a series of warehouse loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wicketworks.session import new_scratch_dir
from wicketworks.sources.warehouse import Load, Warehouse

REFRESH_INTERVAL = "5 minutes"


def start(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Load, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch. Without a `trigger_interval`, process all available data and stop.

    The checkpoint is stored under `name` in the warehouse. On restart, Spark replays the unfinished batch
    with the same rows and batch ID, which resumes the same load and gives exactly-once semantics.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a query with a new checkpoint isn't mistaken for a replay.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(warehouse.increment(f"{name}-{query_id}-{batch_id}"), batch_df)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(load_batch)
    return _start_query(writer, warehouse.checkpoint_path(name), trigger_interval)


def poll(
    spark: SparkSession, job: Callable[[], None], trigger_interval: str | None = None
) -> StreamingQuery:
    """Run `job` every `trigger_interval`, or once if that is None. The job must track its own progress."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return _start_query(
        rate_stream.writeStream.foreachBatch(lambda batch_df, batch_id: job()),
        new_scratch_dir(spark, "poll"),
        trigger_interval,
    )


def _start_query(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint_path).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
