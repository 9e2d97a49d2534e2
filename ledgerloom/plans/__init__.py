"""Named queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

The input directory is never modified. A query whose job writes data uses a new directory under
`spark.checkpoint.dir`, logs its path, and returns the job's output.
"""
