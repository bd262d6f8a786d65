"""Numerical routines for individual daily series, run inside the tasks of grouped Spark operators."""
