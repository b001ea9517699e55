"""Readers of files and record logs, and sinks for files, topics, documents and catalog tables."""
