"""kestrel: keyed event-stream analytics on Apache Spark.

The package turns raw sensor lines, purchase messages, text files and JSON
records into typed tables, and runs keyed analytics over them: running
aggregates in arrival order, event-time, processing-time, session and count
windows, watermark and late-data handling, stateful alerts, table/SQL queries
and sinks to files, JDBC databases, Kafka and a search index.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
DataFrame API, so Catalyst plans it and it runs unchanged on a laptop or a
large cluster.  Stateful operators also come in a Structured Streaming form
(see :mod:`kestrel.streaming`).
"""

__version__ = "0.1.0"
