"""Business reports. Each takes pipeline stage outputs as DataFrames and returns a DataFrame."""
