"""Each job exposed as a function of a SparkSession and a folder containing all its input tables.

Queries that need to write use a new folder under `spark.checkpoint.dir`. To choose the output
location, call the underlying plan or streaming job, or use the command line.
The `*_sql` modules hold equivalent DuckDB SQL for some queries; the tests compare the results.
"""
