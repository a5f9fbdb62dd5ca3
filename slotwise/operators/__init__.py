"""Reports and transformations that take DataFrames or a ``Drop`` and return a DataFrame."""
