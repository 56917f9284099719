"""Readers and writers: tables, log folders, result folders, job databases, the result store."""
