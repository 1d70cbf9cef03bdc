"""Helpers for reading file streams and starting checkpointed micro-batch queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ledgerlens.sources.outputs import resolve
from ledgerlens.sources.scratch import scratch_scope


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` with an explicit schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(resolve(spark, input_dir))
    )


def read_request_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream JSON Lines files as one ``request_body`` per line, with the file's path and modification time."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(resolve(spark, input_dir))
        .selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_modification_time AS received_at",
            "value AS request_body",
        )
    )


def start_micro_batch_query(
    stream_df: DataFrame,
    batch_handler: Callable[[str, DataFrame], object],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_id, batch_df)`` for each micro-batch.

    ``trigger_interval`` is a duration such as ``"1 minute"``; None processes all available data and then stops.
    A batch replayed after a failure keeps its ID, and scratch tables are deleted after each batch. The checkpoint
    is stored in ``output_dir`` and must stay with the tables there, because their batch IDs come from it.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope():
            batch_handler(f"batch-{epoch_id}", batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    return writer.trigger(**trigger).start()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
