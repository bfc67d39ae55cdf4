"""Models trained on the extraction history."""
