"""DataFrame operators of work-in-progress billing: DataFrames in, DataFrames out."""
