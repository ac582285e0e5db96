"""Structured Streaming jobs over the customer change feed and landed CSV files.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into versioned tables, tagging each commit with the batch
id. A batch that is replayed after a failure finds its commits and skips
them, so a restart neither loses nor repeats an event. Results do not depend
on how the input is cut into batches.
"""
