"""Streaming jobs that incrementally update warehouse tables as files arrive.

Corrections can arrive arbitrarily late, so no watermark could safely evict a key. State is
therefore kept in Parquet tables rather than in the executors' state stores. Micro-batch writes are
idempotent, which together with checkpointing gives exactly-once semantics.
"""
