"""userpulse: user-behaviour analytics on Apache Spark.

Turns raw shop-behaviour messages, web access-log lines, login events and order events into
typed tables, ranks the most popular items and urls over sliding event-time windows, detects
bursts and back-to-back runs of failed logins, and reports which orders were paid before a
deadline. Every job is a DataFrame plan (batch) or a Structured Streaming query; Python only
builds the plans.

Layout:

- ``sources``   readers for the raw tables, text files and Kafka, and the Kafka publisher
- ``functions`` column expressions: strict field parsing, epoch and UTC clock arithmetic, text
- ``operators`` reusable DataFrame -> DataFrame steps: ingestion, sliding counts, top-N,
  leaderboard text, keyed sequence scans (next / previous match, bursts), disorder detection
- ``plans``     the batch jobs, each ``job(spark, tables_dir) -> DataFrame``
- ``streaming`` the continuous jobs on Structured Streaming
"""

__version__ = "0.1.0"
