"""pricelake: a price tracker for PC parts built on Spark DataFrames.

The package turns captured product pages into price observations, keeps a
CSV lake of those observations, loads it incrementally into an observation
store, and maintains two marts: a per-product snapshot of the latest price
with its range, and a full history with running statistics per link.

Layout:

* ``functions``  Column expressions (price text, times, HTML class text).
* ``operators``  DataFrame -> DataFrame building blocks (classification,
  statistics, de-duplication, id assignment, merges, page extraction).
* ``sources``    Readers and writers: Parquet tables, the CSV lake, the
  store and versioned mart tables.
* ``plans``      End-to-end jobs: collect, load, marts, full refresh.
* ``streaming``  The same jobs driven by Structured Streaming.
* ``jobs``       Ready-to-run entry points over a directory of tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
