"""tidemark: incremental ingestion and analytics on Spark.

Land typed batches, load new files or rows by high-water mark, keep the newest
version per key by merge or upsert, stream the same loads, audit what cursor
loads miss, and run rating analytics, all with Spark's DataFrame, SQL and
Structured Streaming APIs.
"""

__version__ = "0.1.0"
