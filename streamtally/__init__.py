"""streamtally: keyed event-stream analytics on Spark.

Login, logout, account and published-count topics are read as DataFrames with the
record envelope of a message-log source (key, value, topic, partition, offset,
timestamp, timestampType).  The same DataFrame operators serve batch backfills over
landed topics and Structured Streaming jobs over arriving records.

Layout:

* ``sources``    reading landed topics (batch or stream) and their distinct records
* ``functions``  column expressions: the JSON record codec, time buckets, text rendering
* ``operators``  DataFrame -> DataFrame building blocks (decoding, windowed counts,
                 ordered scans per topic partition, keyed tables, interval joins, graphs)
* ``plans``      the named analytics jobs, each a function of (spark, data_dir)
* ``streaming``  long-running jobs: checkpointed counting streams, idempotent sinks
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
