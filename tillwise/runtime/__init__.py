"""Runtime utilities that make jobs resilient to data skew, growing data volumes and executor loss."""
