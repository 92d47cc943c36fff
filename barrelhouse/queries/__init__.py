"""Predefined jobs and reports over an extract, each a function of ``(spark, data_dir)``.

``data_dir`` is a directory of exported tables (see ``sources.extract``) and is never modified. Jobs
that write create a new lake in the session's shared directory and return the data they wrote.
Reports that need neither raw lines nor uploads also accept the root of a live lake as ``data_dir``.

Each module has a companion ``_sql`` module with equivalent queries in plain DuckDB SQL. The tests
compare their results.
"""
