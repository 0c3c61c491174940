"""Preparing text corpora for language-model training.

Each module holds one operator as a function of DataFrames, and a thin job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table. Nothing
outside this package imports it.
"""
