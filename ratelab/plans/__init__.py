"""End-to-end jobs.  Each takes ``(spark, base_dir)``, reads the named tables
stored under ``base_dir`` and returns a DataFrame.

Module constants ending in ``_SQL`` state, in DuckDB SQL over the same
tables, what the job of the same name returns; the tests compare the two.
"""
