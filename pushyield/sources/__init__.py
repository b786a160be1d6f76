"""Readers and writers: declared-schema table scans, CSV ingest, JDBC, sinks."""
