"""Ready-made queries. Each is a function of a session and a folder of input tables, and returns a DataFrame.

A query that stores something runs the real job against a new warehouse in the session's scratch space, and
returns what it reads back from there. Where SQL can state a query's result, a file named after the query
holds that statement in DuckDB's dialect.
"""
