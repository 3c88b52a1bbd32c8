"""Models trained on the cleaned catalog."""
