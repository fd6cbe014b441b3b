"""Series operators: every function takes and returns DataFrames."""
