"""Batch pipelines by domain: ``loading``, ``quality``, ``reports``, ``analytics`` and ``models``.

In each package the modules define DataFrame transformations, and ``jobs`` runs them on a directory
of tables. A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take
``out``, a path that must not exist yet and defaults to a new one under ``spark.checkpoint.dir``.
The ``sql`` directories hold plain DuckDB reference queries that the tests compare results against.
"""
