"""DataFrame transformations: they take and return DataFrames and write no output."""
