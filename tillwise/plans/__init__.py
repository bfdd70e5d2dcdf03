"""Predefined jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that also write output take an optional `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each `*_sql` module defines the results of its sibling module in DuckDB SQL, as an
independent reference implementation that the tests compare the jobs against.
"""
