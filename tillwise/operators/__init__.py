"""DataFrame transformations for the recommendation pipeline."""
