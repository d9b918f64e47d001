"""Helpers for running streaming queries with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from myolake.session import changed_setting, materialize
from myolake.sources.table import KeyedTable, Progress, Table


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query with a given checkpoint location and trigger.

    Attributes:
        checkpoint: Checkpoint directory on shared storage, unique to this stream.
        every: Trigger interval. If None, the query processes all available data and stops.
    """

    checkpoint: str
    every: timedelta | None = None

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, Progress], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `batch_fn` on each micro-batch with the `Progress` that its table writes must use.

        Spark replays a batch after a failure, and tables that already committed it skip the write.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The query ID is tied to the checkpoint, so it has the same lifetime as the batch IDs.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_fn(batch, Progress(query_id or self.checkpoint, batch_id))

        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        return self._start(stream.sparkSession, writer)

    def upsert_into(self, aggregate: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Keep `table` in sync with a streaming aggregate by upserting the updated groups."""

        def upsert_batch(updates: DataFrame, progress: Progress) -> None:
            if table.has_reached(progress):
                # Spark commits the aggregation state only if the batch is fully evaluated.
                updates.write.format("noop").mode("append").save()
            else:
                table.upsert(updates, progress)

        table.create()
        return self.for_each_batch(aggregate, upsert_batch, "update")

    def append_to(
        self, stream: DataFrame, output_dir: str, partition_by: str
    ) -> StreamingQuery:
        """Append to a Parquet directory using Spark's file sink, which logs committed files."""
        writer = stream.writeStream.format("parquet").option("path", output_dir)
        return self._start(stream.sparkSession, writer.partitionBy(partition_by))

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.every is None:
            # Report the final idle trigger, which `await_completion` uses to detect a complete run.
            with changed_setting(
                spark, "spark.sql.streaming.noDataProgressEventInterval", "0"
            ):
                return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{self.every.total_seconds()} seconds"
        ).start()


def await_completion(query: StreamingQuery) -> None:
    """Wait for a query to process all available data, and raise if it is stopped early.

    In that case its input delivery stays pending, and the next run resumes it.
    """
    query.awaitTermination()
    if query.lastProgress is None or "addBatch" in query.lastProgress.durationMs:
        raise InterruptedError(
            "The stream was stopped before it had read all of its input."
        )


def quarantine_invalid_rows(
    batch: DataFrame, quarantine: Table, progress: Progress
) -> DataFrame:
    """Append the rows that have a `reason` to `quarantine` and return the valid rows."""
    batch = materialize(batch)
    quarantine.append(batch.filter("reason IS NOT NULL"), progress)
    return batch.filter("reason IS NULL")
