"""Models trained on the logs, each with quality metrics computed on held-out data."""
