"""Training-data preparation for language models: one module per operation."""
