"""bankpulse: retail-bank customer analytics on Apache Spark.

The package turns a customer extract (and, optionally, a customer change feed
and raw landed CSV files) into bronze, silver and gold tables and a set of
customer KPIs. Every query is a lazy DataFrame plan; Spark's optimizer and
adaptive execution pick the physical strategy.

Layout:
    functions/  column expressions (surname cleaning, age bands, exact means)
    operators/  table-agnostic relational building blocks
    sources/    readers, the CSV line parser and the versioned table store
    plans/      the KPI catalogue, the batch pipeline, change-feed and
                data-quality jobs
    streaming/  Structured Streaming jobs over the change feed and CSV landings
"""

__version__ = "0.1.0"
