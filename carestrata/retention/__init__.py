"""Purge patients whose retention period has expired."""
