"""Structured Streaming jobs that process feed files as they arrive.

Changes can arrive months late and must never be dropped, so a watermark cannot safely evict state.
The jobs persist state in tables instead, where it is queryable and not limited by executor memory.
Only the digests used to deduplicate resent raw lines are kept in Spark's state store, on disk.
All writes are idempotent, so a batch can be safely replayed after a restart.
"""
