"""Readers and writers: project tables, landing files and the quote endpoint."""
