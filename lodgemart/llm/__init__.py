"""Text operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame,
and a ``*_query(spark, base)`` function that applies it to the whole table
under ``base``.  Nothing else in the package imports this subpackage.
"""
