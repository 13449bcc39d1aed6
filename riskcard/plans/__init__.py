"""Ready-made batch jobs on a lender's tables.

Each is a function of a session and the folder that holds the tables, and returns a DataFrame.
Those that write take an ``out_dir`` as well. Beside each module, a ``_sql`` module states the
same results in plain DuckDB SQL, as a readable definition that the tests hold the jobs to.
"""
