"""Flight punctuality analytics on Spark.

The package answers a fixed set of questions about flight records (airport
traffic, mean delays per carrier, the most punctual carriers and destinations
per airport and route, the best morning and afternoon flight per day and
route) as DataFrame functions shared by batch jobs and Structured Streaming.

Layout:

* ``functions``  column expressions: line splitting, strict field parsing.
* ``operators``  reusable DataFrame operators: filters, means, rankings.
* ``sources``    readers for text files, tables and message streams.
* ``sinks``      delimited text writers and the keyed serving-table upsert.
* ``plans``      the analytics, the batch jobs and the serving loads.
* ``streaming``  per-micro-batch and running-total stream jobs.
* ``queries``    every named query as a function of (spark, tables_dir).
"""

__all__ = ["schema"]
