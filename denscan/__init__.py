"""Density-based clustering (DBSCAN) of large 2-D point tables on Spark.

Every operator takes and returns a DataFrame.  The heavy steps are Spark
joins, aggregations and a checkpointed connected-components loop, so the
work is spread over the cluster and results do not depend on row order or
partitioning.

Sub-packages:

* ``sources``   – reading points, cleaning deliveries, parsing text lines.
* ``functions`` – column expressions: grid cells, distances, label codes.
* ``operators`` – neighbourhoods, components, DBSCAN, label merging, areas,
  summaries, nearest-neighbour distances and estimates.
* ``plans``     – the runnable queries and end-to-end jobs over a folder of
  tables.
* ``streaming`` – Structured Streaming versions of ingestion and clustering.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
