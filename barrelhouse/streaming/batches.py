"""Helpers for running streaming queries with exactly-once micro-batch writes."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barrelhouse.sources.versions import WriteId


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, WriteId], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch, with a write id that is stable across replays.

    Args:
        checkpoint: Checkpoint location from which the query resumes after a restart.
        interval: Trigger interval, such as ``"5 minutes"``. If omitted, the query processes
            all available data and then stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "The stream's id is unknown; is PYSPARK_PIN_THREAD turned off?"
            )
        write_batch(batch, WriteId(query_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within a ``with`` block and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
