"""Generic time series transformations. Each takes a DataFrame as its first argument, so they chain with ``transform``."""
