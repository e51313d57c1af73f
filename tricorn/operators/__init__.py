"""Graph operators. Each takes DataFrames or a ``Graph`` and returns a DataFrame."""
