"""tallyhouse: an incremental food-delivery warehouse built from Spark DataFrame jobs.

Layers:

* ``sources``   -- readers for the raw feeds (Parquet exports, JDBC snapshots, paged HTTP APIs).
* ``functions`` -- column expressions: extended-JSON handling, timestamp parsing, money rules.
* ``operators`` -- reusable table operators: rankings, keyed merges, surrogate keys, checks, lookups.
* ``plans``     -- the warehouse jobs: staging, detail layer (dimensions and facts), marts, reports.
* ``streaming`` -- Structured Streaming versions of the incremental loads.

Every job is a lazy DataFrame plan; only single scalars (cursors, a handful of bucket
boundaries) ever reach the Spark driver.
"""

__version__ = "0.1.0"
