"""Stream sinks and runners: file, topic and table outputs with checkpointed restarts."""
