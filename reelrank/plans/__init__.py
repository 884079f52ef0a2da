"""Complete batch jobs.

Each job takes a session and the folder of input tables, and returns a DataFrame. Most also take
``output``, the workspace in which they store and find artefacts; without it they use a fresh scratch folder.
The ``*_sql`` modules state the same results in plain DuckDB SQL, for the tests.
"""
