"""Operators that turn a raw text corpus into training data.

Each module holds one operator with a general interface on DataFrames and a
function of ``(spark, folder)`` that runs it over a folder of Parquet tables.
Nothing else in the library imports this package.
"""
