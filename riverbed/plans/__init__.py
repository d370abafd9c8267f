"""End-to-end jobs: a source, record and aggregate steps, and a sink, run on Spark."""
