"""Models trained on visit data, each with its own evaluation metrics."""
