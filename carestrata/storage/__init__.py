"""Storage layer: Parquet directories on shared storage, registered in the Spark catalog."""
