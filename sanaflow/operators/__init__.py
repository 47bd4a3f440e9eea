"""Column-parameterised DataFrame operators.

Each operator is a function from DataFrames to a DataFrame (plus, for fitted
operators, a small fitted value object). They take column names as
parameters; the survey preset lives in :mod:`sanaflow.schema`.
"""
