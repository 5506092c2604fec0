"""Entity resolution: linking patient ids that belong to the same person."""
