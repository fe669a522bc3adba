"""dimflow: keep warehouse dimension tables up to date and work with skewed data on Spark.

The library is a set of plain functions over DataFrames:

* ``dimflow.operators`` -- Type 1, 2 and 3 slowly changing dimension merges, history
  views, salting and skew-aware joins, approximate sketches and reports.
* ``dimflow.sources`` -- declared table schemas, validated ingestion, repeatable
  sample data and partitioned storage.
* ``dimflow.plans`` -- ready-made jobs that read the customer tables from a folder and
  run one operator pipeline, each a function of ``(spark, base_dir)``.
* ``dimflow.streaming`` -- Structured Streaming versions of the ingest and merge jobs.
"""

__version__ = "0.1.0"
