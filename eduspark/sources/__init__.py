"""Readers and writers: declared schemas for the raw tables, file and JDBC
extractors, and the sinks the jobs write to."""
