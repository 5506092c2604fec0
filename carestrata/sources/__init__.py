"""Ingestion into the raw layer from Parquet inputs, batches and delivered text files."""
