"""Machine learning models for visit data. Feature engineering and training run in Spark on the full dataset."""
