"""Preparing web text for training language models, as Spark jobs.

Each module holds one operator, which takes DataFrames and parameters and
returns a DataFrame, and below it the job that applies the operator to the
``documents`` table of a folder.
"""
