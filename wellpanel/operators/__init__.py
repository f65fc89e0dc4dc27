"""Transformations that take DataFrames and column names and return a DataFrame.

They work on any panel dataset, that is, any table of measures by entity and period.
"""
