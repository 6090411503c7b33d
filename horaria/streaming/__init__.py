"""Structured Streaming variants: entries arrive as files, in any order and batching.

Every query keeps its state in a checkpoint folder, so a stopped query resumes
where it left off without losing or double counting entries.  No watermark is
set: an entry is never dropped as too late.  De-duplication state is keyed by
``entry_id`` and spread over the shuffle partitions; for very large states use
the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""
