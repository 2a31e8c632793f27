"""Job-vacancy analytics on Spark.

Loads a paged JSON vacancy feed into a postings table and a providers table,
profiles the raw feed, and computes labour-market reports. Every job is a
DataFrame plan: functions take DataFrames (or a session and paths) and return
lazy DataFrames, so Catalyst decides scans, pushdown and shuffles.
"""

__version__ = "0.1.0"
