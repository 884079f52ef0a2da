"""Personalised full-text search and ranking for a movie catalog, as PySpark jobs."""

__version__ = "0.1.0"
