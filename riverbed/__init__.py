"""riverbed: batch and streaming log, text and event analytics on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` jobs built from Spark SQL
column expressions, so that one function serves a table and a stream:

* ``riverbed.functions``  column expressions: Java-style splitting and trimming,
  strict number, JSON, time, URL and IPv4 parsing.
* ``riverbed.sources``    readers for text lines, JSON, delimited files, broker
  records (Kafka), sockets and JDBC tables.
* ``riverbed.sinks``      text, CSV, quarantine, JDBC append/upsert, Kafka and
  console writers.
* ``riverbed.operators``  grouped counts, ranking, top-k, the bucketed range
  join and bounded-memory sketches.
* ``riverbed.plans``      the end-to-end jobs, one module per domain.
* ``riverbed.streaming``  running, per-batch and windowed versions of the jobs
  on Structured Streaming.
"""

__version__ = "0.1.0"
