"""Activity, spend and billing reports built from staged patients and visits."""
