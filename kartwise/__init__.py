"""kartwise: Spark-native cleaning, validation, loading and reporting for retail delivery data.

The library is a set of DataFrame-to-DataFrame operators (``operators``), scalar column
expressions (``functions``), dataset plans that chain them (``plans``), readers and writers
(``sources``, ``sinks``), Structured Streaming jobs (``streaming``) and ready-to-run jobs that
take a session and a folder of raw tables (``jobs``).
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming", "jobs"]
