"""riverbed: record ingestion jobs on PySpark that run the same on tables and on streams.

The library reads topic archives or Kafka topics, landing directories of text files and
database tables; decodes CSV and JSON records against declared or sampled schemas;
validates, reshapes and aggregates them; and delivers results to files, topics and
tables with checkpointed restarts. Every job is a composition of built-in Spark SQL and
Structured Streaming operators.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
