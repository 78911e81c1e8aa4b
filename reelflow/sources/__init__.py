"""Readers and writers: files in four formats, stored tables and their catalog entries."""
