"""Readers: topic archives and Kafka topics, landing directories, tables, samples, rate."""
