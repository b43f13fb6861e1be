"""keeltrail: incremental ingestion and record history on Spark.

The library reads source tables, change feeds, delimited files and decoded
workbooks; fingerprints every row by key and content; works out what is new
or changed; and keeps stage tables and an append-only, versioned history with
a current view, file lineage and restartable load tracking.

Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans the whole load, and the few writers sit at the edges.

Packages:

* ``functions``  column expressions: text rendering, fingerprints, names.
* ``sources``    scans: catalogs, change feeds, landing files, source tables.
* ``operators``  history sequencing, merges, views, control tables, sinks.
* ``plans``      whole loads of a table or a file feed, and the job runner.
* ``streaming``  Structured Streaming forms of the loads and the change feed.
"""

__version__ = "0.1.0"
