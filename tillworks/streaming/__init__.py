"""Structured Streaming jobs that read the message topic and the landing directory.

Each `start_` function takes a stream and a `Destination` and returns the running query. The
registered queries run the same jobs over the retained topic until all records are processed.
"""
