"""The dimensional model of the analytics layer."""
