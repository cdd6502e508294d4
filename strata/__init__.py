"""strata: layered table pipelines and keyed time series on Spark DataFrames.

Subpackages
-----------
functions  column expressions (address cleaning, keyed random draws, chunks, numeric helpers)
operators  DataFrame-to-DataFrame operators (as-of join, latest row per key, numbering,
           edits and versions, profiles, sketches, skew-aware joins)
sources    declared schemas, table and file I/O, catalog and JDBC helpers
plans      end-to-end jobs over the household, holdings, edit-feed and benchmark tables
streaming  Structured Streaming jobs (activity counts, streamed payouts, incremental loads)
"""

__version__ = "0.1.0"
