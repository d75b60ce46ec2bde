"""Predefined queries over a directory of tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame and uses the default settings.
Queries that run a full job write its tables to ``output_dir``, overwriting them on a rerun. If ``output_dir`` is not
given, they write to a new directory under ``spark.checkpoint.dir``.

The ``*_SQL`` constant next to a query is its reference implementation in DuckDB SQL, over views named after the
tables. The library never executes it; the tests compare the two results.
"""
