"""Batch jobs.

Each function in a module's ``__all__`` takes ``(spark, data_dir)``, reads the input tables from
that directory and returns a DataFrame. The ``sql`` directory contains the equivalent SQL queries.
"""
