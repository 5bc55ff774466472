"""Column expressions that need no joins or shuffles and work on both batch and streaming DataFrames."""
