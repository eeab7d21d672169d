"""Shared helpers for checkpointing and running streaming jobs.

Each job is a function that takes a streaming DataFrame and a store and returns a writer that is ready
to start. Checkpoints are saved in the store, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lanewise.schema import EVENTS, Feed
from lanewise.sources.feeds import FeedFolder, iter_drop_streams
from lanewise.sources.store import Store, Transaction

# How often to poll a running query's progress.
POLL_INTERVAL_SECONDS = 5


class DropOutOfOrder(RuntimeError):
    """Raised when rows arrive for already finalized days. The job's output omits them and must be rebuilt."""


def for_each_batch(
    stream: DataFrame, store: Store, name: str, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Create a writer that calls ``handler`` on each micro-batch. A batch may be replayed after a crash."""
    return _create_checkpointed_writer(stream, store, name).foreachBatch(
        lambda batch, _: handler(batch)
    )


def create_transactional_writer(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Create a writer that calls ``handler`` in a transaction and commits each micro-batch exactly once."""
    last_batch_key = f"last_batch_of_{name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            if txn.notes.get(last_batch_key) != batch_id:
                handler(txn, batch)
                txn.notes[last_batch_key] = batch_id

    return _create_checkpointed_writer(stream, store, name).foreachBatch(process_batch)


def create_event_log_writer(
    events: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Create a writer that appends events exactly once to a Parquet directory in the store."""
    return (
        _create_checkpointed_writer(events, store, name)
        .format("parquet")
        .option("path", f"{store.root}/{name}")
    )


def read_event_log(store: Store, name: str) -> DataFrame:
    """Read the rows committed by :func:`create_event_log_writer`."""
    return store.spark.read.schema(EVENTS.schema).parquet(f"{store.root}/{name}")


def run(writer: DataStreamWriter, every: str | None = None) -> None:
    """Process the available data and stop, or keep running at trigger interval ``every``, such as ``"5 minutes"``.

    Spark silently discards rows older than the watermark. This function raises :class:`DropOutOfOrder` instead.
    """
    query = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
    is_terminated = False
    while not is_terminated:
        is_terminated = query.awaitTermination(POLL_INTERVAL_SECONDS)
        state_operators = [
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        ):
            query.stop()
            raise DropOutOfOrder(
                f"{dropped_count} rows came after later drops had moved the watermark past them"
            )


def catch_up(
    job: Callable[[DataFrame, Store], DataStreamWriter],
    source: FeedFolder,
    feed: Feed,
    store: Store,
) -> None:
    """Run or resume a job that requires ordered feed drops over an unordered backlog.

    A file stream orders files by modification time, which need not match drop order in a backlog. The
    backlog is therefore staged in the store by run date, using the files present at the first call.
    """
    backlog_key = f"backlog_of_{job.__name__}"
    with store.transaction() as txn:
        if backlog_key not in txn.notes:
            txn.notes[backlog_key] = f"_backlogs/{uuid.uuid4().hex}"
            source.sort_by_drop(feed, f"{store.root}/{txn.notes[backlog_key]}")
    for stream in iter_drop_streams(
        store.spark, f"{store.root}/{store.notes[backlog_key]}", feed
    ):
        run(job(stream, store))


def _create_checkpointed_writer(
    stream: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", f"{store.root}/_checkpoints/{name}"
    )
