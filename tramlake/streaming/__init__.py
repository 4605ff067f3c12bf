"""Streaming jobs that update tables incrementally as log and request files arrive.

Rows can arrive days late and must still be counted, so no watermark could safely evict Spark's
streaming state. State is therefore kept in stored tables partitioned by day, and each batch
rewrites only the affected partitions.
"""
