"""triagelake: multi-tenant event triage and change-feed lake jobs on Spark.

Messages from a queue are checked against a per-type JSON contract, stored once
per tenant and event id, or routed to retry and dead-letter tables with a
reason.  The event store's change feed lands as raw JSON text, which is reduced
to a latest-state, day-partitioned Parquet table that Spark SQL can query.

Every operator is a function from DataFrames to a DataFrame; the same operators
serve batch jobs (``triagelake.plans``) and Structured Streaming
(``triagelake.streaming``).
"""

from triagelake.session import configure, work_root

__all__ = ["configure", "work_root"]
