"""Readers and writers: declared-schema tables, JDBC, and the JSON state document."""
