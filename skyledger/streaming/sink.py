"""Exactly-once sink that writes micro-batches to a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.sources.scratch import short_lived_scratch
from skyledger.sources.store import Draft, TableStore


def get_last_batch_metadata(store: TableStore, stream_name: str) -> dict:
    """Return the metadata of the stream's last published batch, or an empty dict if there is none."""
    return next(
        (
            snapshot.note
            for snapshot in store.history()
            if snapshot.note.get("stream") == stream_name
        ),
        {},
    )


def write_stream_to_store(
    stream: DataFrame,
    store: TableStore,
    stream_name: str,
    apply_batch: Callable[[DataFrame, Draft], None],
) -> DataStreamWriter:
    """Publish everything that ``apply_batch`` writes for a micro-batch as one version, tagged with the batch ID.

    Spark retries the last batch after a failure. If it was already published, its ID is found and it is skipped;
    otherwise none of its writes were ever visible. The checkpoint is kept inside the store so the two stay in sync.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if get_last_batch_metadata(store, stream_name).get("batch_id", -1) >= batch_id:
            # Stateful operators save their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = store.draft()
        with short_lived_scratch():
            apply_batch(batch_df, draft)
        draft.publish(job="stream", stream=stream_name, batch_id=batch_id)

    return stream.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", f"{store.root}/_streams/{stream_name}"
    )
