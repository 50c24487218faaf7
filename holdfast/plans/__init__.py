"""Batch jobs.

Every job takes a session and the folder of the input tables, and returns a DataFrame. Jobs that publish
results also take ``out_dir``; without it they write to a new folder in the cluster's shared space.
The ``*_sql`` modules state the same results in DuckDB SQL, for the tests to compare with.
"""
