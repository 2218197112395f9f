"""The batch jobs, one package per subject.

A job is a function of a session and a data folder that returns its result as a DataFrame. Jobs that store
tables take an `output_dir`. Each module lists its jobs in `__all__`; its other public functions are the
steps of those jobs and work on any DataFrame with the right columns. The `sql` module of each package
states the same results in DuckDB's SQL, and the tests compare the two.
"""
