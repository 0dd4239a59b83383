"""Readers and writers: stored tables, scan listings, archives and sinks."""
