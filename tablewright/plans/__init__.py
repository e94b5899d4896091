"""End-to-end batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write output also take ``output_dir``; see ``tablewright.sources.outputs`` for its layout.
The ``*_sql`` modules define equivalent DuckDB queries that the tests use as a reference.
"""
