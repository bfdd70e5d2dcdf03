"""Compute kernels that the corpus operators run on bounded batches of data inside Spark tasks."""
