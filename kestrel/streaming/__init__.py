"""Checkpointed Structured Streaming pipelines and their keyed sinks."""
