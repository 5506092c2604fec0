"""Extracts for data sharing: a pseudonymized summary export and a sample of the raw tables."""
