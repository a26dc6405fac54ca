"""Preparing text corpora for language-model training.

Each module is one operator: a function over DataFrames with its own general
interface, and a job ``(spark, data_dir) -> DataFrame`` that applies it to the
tables of a folder.  Jobs read whole tables and whole texts.
"""
