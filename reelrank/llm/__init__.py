"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to the corpus tables. Nothing else
in the library depends on this subpackage.
"""
