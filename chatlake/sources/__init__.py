"""Readers: project tables, the raw zone on disk, and the table catalog."""
