"""Shared streaming helpers: a ``foreachBatch`` sink for a store and an ``availableNow`` runner."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.store import Store


def build_store_writer(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    process_batch: Callable[..., None],
    *,
    output_mode: str = "update",
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    numbered: bool = False,
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` per micro-batch and checkpoints to the store.

    Each batch is reduced by ``condense``, materialized once, and read back in the store's session,
    where adaptive query execution is enabled, unlike in the stream's own session. Scratch data is
    freed after each batch. If ``numbered`` is set, ``process_batch`` also receives the batch id,
    which is stable across replays.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            materialized_df = materialize(condense(batch_df), store.spark)
            if numbered:
                process_batch(materialized_df, batch_id)
            else:
                process_batch(materialized_df)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    return writer.option(
        "checkpointLocation", store.path(f"_progress/{checkpoint_name}")
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
