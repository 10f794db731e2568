"""Predefined jobs over a directory of input tables, each a function of ``(spark, data_dir)``.

Each subpackage defines its jobs in ``queries.py``. The adjacent ``.sql`` files are reference
implementations in plain DuckDB SQL, not designed for scale; they document the expected results,
and the tests compare the jobs against them.
Jobs that write tables use a new path under the session's shared folder.
"""
