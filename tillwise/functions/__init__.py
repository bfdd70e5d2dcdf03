"""Column expressions for item arrays, ranking metrics and deterministic random sampling."""
