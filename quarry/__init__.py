"""quarry: batch text and table analytics written on the Spark DataFrame API.

Subpackages:

- ``sources``: readers for line, delimited, fixed-width and word-list inputs, and text sinks.
- ``functions``: column expressions (tokenisers, bucket and key builders, distances, stemming).
- ``operators``: reusable ``DataFrame -> DataFrame`` operators (joins, aggregates, top-k,
  nearest-word search, scaling, k-means steps).
- ``plans``: the analytics jobs, each bound to its input tables by ``(spark, tables_dir)``.
- ``streaming``: incremental and Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
