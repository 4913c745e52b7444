"""ratecraft: rating reports, item similarity and review classification on Spark.

The library is a set of DataFrame-to-DataFrame functions.  ``sources`` reads and
ingests the raw tables, ``functions`` holds column expressions (tokenisers,
rounding, field splitting), ``operators`` holds the reusable relational building
blocks, ``plans`` wires them into named jobs over a table root, and
``streaming`` runs the incremental variants with Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
