"""Models that transform the raw tables into the patient summary, and the build that publishes them."""
