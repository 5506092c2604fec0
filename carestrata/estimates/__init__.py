"""Approximate aggregations using bounded-size, mergeable sketches to avoid shuffling every visit."""
