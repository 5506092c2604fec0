"""Structured Streaming jobs that keep tables up to date as raw files arrive.

The jobs do not use watermarks, because visits arrive months late and late data must not be dropped. Every job can
be stopped and restarted at any time without losing or duplicating rows.
"""
