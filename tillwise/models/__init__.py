"""Trained models: factor models, the attribute model and the boosted re-rankers."""
