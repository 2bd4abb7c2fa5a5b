"""Structured Streaming jobs over the raw tables arriving as files.

Each job reads a folder where export files land, keeps its state in a
checkpoint folder and writes its result to an output table.  Output writes are
idempotent per micro-batch (a complete result replaces the table, or a keyed
upsert picks the same winners again), so a restart from the checkpoint neither
loses nor double counts a batch.

For large state (exact deduplication keeps one key per distinct row ever seen)
use the RocksDB state store provider::

    spark.sql.streaming.stateStore.providerClass =
        org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider
"""
