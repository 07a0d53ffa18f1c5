"""Readers and writers: explicit-schema table scans, corpus loaders and sinks."""
