"""Write a stream to a table store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokewise.sources.store import Commit, TableStore

# A reader must finish within this many batches, after which its snapshot's files may be deleted.
RETAINED_VERSIONS = 5


def start_stream(
    stream: DataFrame,
    output_path: str,
    write_batch: Callable[[Commit, DataFrame], object],
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch, inside one commit to the store at ``output_path``.

    The commit records the batch ID, so a batch that Spark replays after a restart is not applied twice.
    Offsets and state are checkpointed in the same directory, so restarting with the same path resumes the query.
    The query processes all available data and stops, unless ``every`` sets a trigger interval such as ``"1 minute"``.
    Files written by the query are deleted once no retained version references them.
    """
    store = TableStore(stream.sparkSession, output_path)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().notes.get("last_batch", -1):
            # Spark saves a batch's aggregation state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit() as commit:
            write_batch(commit, batch)
            commit.notes["last_batch"] = batch_id
        store.release_own_history(RETAINED_VERSIONS)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", (store.location / "_stream").path
    ).start()
