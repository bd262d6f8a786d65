"""Predefined queries over a directory of Parquet tables, each a function of (spark, data_dir).

Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, used as the reference in tests.
"""
