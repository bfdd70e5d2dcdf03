"""Recommendation and candidate list lengths shared across jobs."""

LIST_LENGTH = 5
FACTOR_CANDIDATES = 40
OWN_CANDIDATES = 50
# The list lengths at which candidate recall is measured.
CURVE_LENGTHS = (20, 50, 100, 200, 500, 750, 1000)
