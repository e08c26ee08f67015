"""Readers: stored tables, the delimited export scan, and stream sources."""
