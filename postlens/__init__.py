"""postlens: Spark-native analytics for micro-blogging posts.

The library turns raw capture archives, compacted post tables, a live post
stream and trending snapshots into count reports, trending lists and A-Z
hashtag leaderboards.  Every job is a chain of DataFrame transformations, so
Catalyst plans, prunes and distributes the work; only sinks trigger execution.

Layout:
  functions/  column expressions (tokenising, platform rule, time keys, text formats)
  operators/  DataFrame -> DataFrame building blocks (counts, windows, top-k, ...)
  sources/    table, archive and snapshot readers
  sinks/      partitioned tables, JSON arrays, text reports and published files
  plans/      end-to-end batch jobs, each taking (spark, table_folder)
  streaming/  Structured Streaming jobs over the live post stream
"""

__version__ = "0.1.0"
