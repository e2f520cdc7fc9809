"""Table-level operators: DataFrames in, DataFrame out, planned by Catalyst as a whole."""
