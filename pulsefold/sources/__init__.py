"""Readers for tables and delivered text files, and writers for publishing results."""
