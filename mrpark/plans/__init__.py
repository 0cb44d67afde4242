"""Jobs that read the input tables from a folder and return DataFrames."""
