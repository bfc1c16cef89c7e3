"""Predefined queries over a folder of route tables, each a function of (spark, sf_dir).

Queries only select inputs and parameters and delegate the work to the other packages. Anything they
write goes to new folders under spark.checkpoint.dir. Where SQL can express the result, a query is
paired with an equivalent DuckDB statement that the tests use as a reference.
"""
