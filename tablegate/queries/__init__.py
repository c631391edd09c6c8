"""Predefined queries over a folder of input tables (see :mod:`tablegate.queries.inputs`).

Each takes ``(spark, folder)`` and returns a DataFrame. Queries that run a full job use a session-scoped scratch
store, so they act as dry runs; :mod:`tablegate.plans` operates on a persistent store.
The ``*_sql`` modules contain equivalent queries in DuckDB SQL, and the tests compare the results.
"""
