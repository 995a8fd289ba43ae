"""gridlake: a Spark-native lake for gridded and regional monthly series.

The package ingests data cubes (one row per source file, time and grid cell,
one column per variable) and region shapes into partitioned Parquet tables,
and answers point, map, region, point-in-polygon and export queries over them
as DataFrame operations.

Sub-packages:

* ``sources``   -- readers for the raw inputs (cubes, shapes, manifest, lake files).
* ``functions`` -- column expressions (dates, point text, polygon tests).
* ``operators`` -- DataFrame-to-DataFrame building blocks (filters, reshaping,
  dimensions, facts, integrity checks, spatial joins, clustering, statistics).
* ``plans``     -- end-user queries, the lake's tables and the ingest job.
* ``streaming`` -- Structured Streaming ingest and lookup jobs.
"""

__version__ = "0.1.0"
