"""Generic warehouse operators: DataFrames in, DataFrames out."""
