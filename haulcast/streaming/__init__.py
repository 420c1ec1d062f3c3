"""Structured Streaming jobs.

Shipments can arrive weeks late and must still be counted, so no job sets a watermark. State bounded
by the number of dates is kept in Spark's state store. State that grows with data volume is kept in
Parquet tables, so a micro-batch reads only the dates it needs and adaptive query execution, which
is disabled in stateful queries, can split skewed keys.

The functions in each module's ``__all__`` take ``(spark, data_dir)``, replay the archived tables in
that directory through a job and return its final table. The ``sql`` directory contains the
equivalent SQL queries.
"""
