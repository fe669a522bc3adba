"""Ready-made jobs over the customer tables, each a function of ``(spark, base_dir)``.

``base_dir`` is a folder holding ``customer_dim.parquet``, ``customer_changes.parquet``,
``customer_history.parquet``, ``purchases.parquet`` and ``city_regions.parquet``.  Jobs
that write use fresh folders under the session's shared work root (see
``dimflow.session.work_root``) and return a DataFrame over what they wrote.
"""
