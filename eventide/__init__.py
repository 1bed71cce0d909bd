"""eventide: event-time analytics for append-only event feeds on Apache Spark.

The package counts events per key in tumbling event-time windows under a
watermark, in batch and in Structured Streaming, explains what a streaming
window count emits, keeps in state or drops as late, validates and profiles
the raw feeds, and turns logged streaming progress into monitoring reports.

Layout:

* ``sources``   - reading the feed tables, the progress log and staging
  arrival ticks as files a stream can replay in order.
* ``functions`` - column expressions: window bounds, event-type
  normalisation, repeatable hash draws.
* ``operators`` - DataFrame -> DataFrame building blocks (window counts, the
  per-tick watermark rules, feed profiling, generation).
* ``streaming`` - Structured Streaming jobs: window counts in complete,
  append and upsert form, drains, and the helpers that run them to the end.
* ``plans``     - the named jobs: each takes a SparkSession and the folder
  that holds the tables and returns a DataFrame.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
