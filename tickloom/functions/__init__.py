"""Scalar column expressions that use only built-in Spark functions.

Arguments are column names or SQL expressions; results are `Column`s.
"""
