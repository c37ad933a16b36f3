"""Predefined queries that run each job and report against a directory of Parquet tables.

Each query is a function of ``(spark, data_dir)``. Most reports also accept a run time ``at`` or a
``selection``, with defaults defined in ``standard_run``. Any output is written to a new path under the
session's shared directory. Where the default result can be expressed in DuckDB SQL, a ``*_SQL`` constant
next to the function provides a simple reference implementation for the tests.
"""
