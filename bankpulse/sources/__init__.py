"""Readers for the inputs, the CSV line parser and the versioned table store."""
