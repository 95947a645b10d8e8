"""Preparation of language-model training text: one module per operator.

Each module offers an operator over DataFrames with its own options, and a job
``(spark, tables_dir)`` that applies it to the whole table it is meant for.
"""
