"""Operators that prepare training text: filters, extraction, de-duplication, packing.

Each module is one operator with a general function over DataFrames and a job of
(spark, data_dir) that applies it to the tables of a data folder.
"""
