"""Exactly-once streaming sink that commits micro-batches to a store."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vulnscope.operators.keys import filter_new_rows
from vulnscope.session import create_empty_df, materialize, temporary_settings
from vulnscope.sources import files
from vulnscope.sources.store import Changes, Store

# Streams never drop late rows, so state is unbounded and must stay off-heap. These defaults apply
# at query start unless the session overrides them.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StoreSink:
    """Commits each micro-batch as one run. `store` is the snapshot after the latest commit.

    Spark replays a batch if it stops before checkpointing it. The batch id is recorded in the run's
    commit marker, so replays are detected and skipped. Each batch starts from the latest snapshot,
    so other jobs may write to the tables while the query is running.
    """

    store: Store
    checkpoint: str
    changes_of: Callable[[Store, DataFrame], Changes]

    def start(
        self,
        stream_df: DataFrame,
        output_mode: str = "append",
        poll_seconds: int | None = None,
    ) -> StreamingQuery:
        """Start the query. It stops after the available data unless `poll_seconds` is set."""
        spark = self.store.spark
        writer = (
            create_triggered_writer(stream_df, poll_seconds)
            .outputMode(output_mode)
            .foreachBatch(self._apply)
        )
        settings = {
            key: spark.conf.get(key, None) or default
            for key, default in _STATE_STORE_CONFIG.items()
        }
        with temporary_settings(spark, settings):
            return writer.start(checkpointLocation=self.checkpoint)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.store.spark
        query_id = json.loads(files.read_text(spark, f"{self.checkpoint}/metadata"))[
            "id"
        ]
        note = f"stream-{query_id}-{batch_id}"
        if note not in self.store.notes:
            # AQE is disabled in a stateful stream's session, so rebind the batch to our session.
            rebound_df = create_empty_df(spark, batch_df.schema).union(batch_df)
            self.store = self.store.commit_once(
                note, lambda store: self.changes_of(store, rebound_df)
            )
        else:
            # Spark only commits streaming state for a batch that has been fully consumed.
            batch_df.write.format("noop").mode("append").save()


def create_triggered_writer(
    stream_df: DataFrame, poll_seconds: int | None
) -> DataStreamWriter:
    """Create a writer that triggers every `poll_seconds`, or uses `availableNow` if it is None."""
    if poll_seconds is None:
        return stream_df.writeStream.trigger(availableNow=True)
    return stream_df.writeStream.trigger(processingTime=f"{poll_seconds} seconds")


def process_available_batches(
    stream_df: DataFrame,
    store: Store,
    checkpoint: str,
    build_changes: Callable[[Store, DataFrame], Changes],
    output_mode: str = "append",
) -> Store:
    """Process all available micro-batches through a `StoreSink` and return the updated store."""
    sink = StoreSink(store, checkpoint, build_changes)
    sink.start(stream_df, output_mode).awaitTermination()
    return sink.store


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    key_columns: Sequence[str],
    table_name: str,
    output: str,
    checkpoint: str,
) -> DataFrame:
    """Keep a table in sync with a streaming aggregate by upserting each batch's updated rows."""

    def build_changes(store: Store, batch_df: DataFrame) -> Changes:
        updates_df = materialize(batch_df)
        unchanged_df = filter_new_rows(
            store.read_or_empty(table_name, aggregate_df.schema),
            updates_df,
            key_columns,
        )
        return Changes(replace={table_name: updates_df.unionByName(unchanged_df)})

    store = Store.open(aggregate_df.sparkSession, output)
    updated_store = process_available_batches(
        aggregate_df, store, checkpoint, build_changes, "update"
    )
    return updated_store.read_or_empty(table_name, aggregate_df.schema)
