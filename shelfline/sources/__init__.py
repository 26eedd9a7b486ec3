"""Readers and writers: input tables, delivered text files, saved tables."""
