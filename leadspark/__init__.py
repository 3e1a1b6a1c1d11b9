"""leadspark: sales-lead data jobs on Apache Spark.

The package cleans and validates incoming lead and user commands, assigns
new leads to the least-loaded agents, applies bulk changes under role rules
with an audit trail, maintains sessions and request quotas, and answers
search, pipeline, agent-performance and activity queries.  Every job takes
and returns Spark DataFrames and is written with the public DataFrame,
Spark SQL and Structured Streaming APIs.

Layout:

* ``sources``   – typed reads of the stored tables and command logs, the
  day-partitioned activity archive and the JDBC copy.
* ``functions`` – column-expression helpers (JavaScript-style trimming,
  e-mail rules, display labels, JSON payloads, deterministic ids).
* ``operators`` – the DataFrame-to-DataFrame jobs.
* ``plans``     – multi-step jobs that write outputs (command batches,
  snapshot ingest, dashboard tables) and the ``(spark, folder)`` entry
  points of every query.
* ``streaming`` – Structured Streaming versions of intake, changes,
  sessions and request quotas.
"""

__all__ = ["session"]
