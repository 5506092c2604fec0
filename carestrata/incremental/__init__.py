"""Incremental processing: batch merges into stored tables and point-in-time history."""
