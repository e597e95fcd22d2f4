"""The reports: each function takes input DataFrames and parameters and
returns one lazy DataFrame."""
