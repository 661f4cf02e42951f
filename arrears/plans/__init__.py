"""Business compositions of the operators: each function maps DataFrames to DataFrames."""
