"""Operators that turn a crawl of texts into training data for language models.

Each operator takes DataFrames and returns DataFrames. Work on whole texts runs
as Arrow batches inside Spark tasks; everything that has to meet across
documents is partitioned, joined or aggregated by Spark.
"""
