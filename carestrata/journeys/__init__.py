"""Longitudinal analyses of staged visits, covering every non-null patient id, registered or not."""
