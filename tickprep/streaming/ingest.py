"""Continuous load of the feed into the shared tick store.

Each micro-batch is one load of the store, labelled by the stream's checkpoint and the batch
number.  A batch repeated after a stop finds its label and adds nothing, so no row is lost or
written twice, and batch loads may fill the same store in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickprep.sources.store import store_rows
from tickprep.sources.tick_store import TickStore


def start_store_ingest(feed: DataFrame, store: str, checkpoint: str, available_now: bool = True,
                       interval: str = "1 minute", only_new: bool = False) -> StreamingQuery:
    """Start loading a feed stream into the store at ``store``.

    Redeliveries are kept, unless ``only_new`` leaves out every ``seq`` that the store holds.
    """
    target = TickStore(feed.sparkSession, store)

    def load(batch: DataFrame, batch_id: int) -> None:
        label = f"{checkpoint}#{batch_id}"
        if only_new:
            target.add_new(store_rows(batch), label)
        else:
            target.write(store_rows(batch), label=label)

    writer = feed.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
