"""rivulet: batch and streaming data jobs written as plain PySpark.

The package is organised the way a Spark job is:

* ``sources``   -- reading and writing files, databases, catalog tables and the message log;
* ``functions`` -- column expressions (tokenising, decoding, parsing) that stay inside the JVM;
* ``operators`` -- reusable DataFrame-to-DataFrame steps (lookups, aggregates, reuse of results);
* ``streaming`` -- Structured Streaming runners: per-batch work, running state, windows, delivery;
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame.
"""

__all__ = ["session"]
