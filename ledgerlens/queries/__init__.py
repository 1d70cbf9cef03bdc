"""Predefined reports over a folder of Parquet tables. Each is a function taking ``(spark, data_dir)``.

Reports that run a job publish its output to a scratch folder; call the job in ``ledgerlens.plans`` to
persist it. The ``*_sql`` modules provide equivalent DuckDB queries that the tests use as a reference.
"""
