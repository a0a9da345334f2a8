"""Every job and report as a function of a session and a ``data_dir``.

That is a warehouse, or a folder of ``<name>.parquet`` tables, and it is never changed. A report only reads it. A job
is run as a trial: it does all its writing and logging in a warehouse of its own that starts from those tables.

Beside each module, ``<module>_sql`` states the same results in plain SQL (DuckDB dialect), rule by rule and without
regard to speed. The tests compare the two.
"""
