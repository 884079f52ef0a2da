"""DataFrame-to-DataFrame building blocks for indexing, ranking and learning."""
