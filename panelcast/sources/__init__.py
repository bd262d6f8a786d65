"""Readers and writers: workbooks, CSV, Parquet tables and relational databases."""
