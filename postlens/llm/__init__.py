"""Operators that prepare text corpora and vectors for model training.

Each module holds one operator as a function of DataFrames, with its general
parameters, and a ``run_*`` function that applies it to the tables of a
folder. Python code inside tasks works on Arrow batches; Spark does the
partitioning, the shuffles and the joins.
"""
