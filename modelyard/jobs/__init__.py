"""Batch jobs, one module per subject area.

A query is a function that takes ``(spark, tables)`` and returns one DataFrame; see
:mod:`modelyard.sources.tables` for ``tables``. Each module's ``run(spark, tables, output)`` runs its full workflow,
writing results, reports, rejected rows and fitted models under ``output``.

Each ``*_sql`` module holds the DuckDB reference queries that tests compare with the corresponding job's results.
"""
