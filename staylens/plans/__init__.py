"""The analyses: one function per result table, composed from DataFrames."""
