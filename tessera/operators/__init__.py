"""DataFrame-to-DataFrame operators: dataset building, splits, profiles, metrics, log analysis, images, models."""
