"""Structured Streaming jobs that incrementally update warehouse tables as files land in an inbox.

Fleet records can arrive weeks late and must still be processed, so no job uses a watermark. Each keeps either a
small amount of per-key state in Spark's state store, or a history table used to recompute only the affected rows.
"""
