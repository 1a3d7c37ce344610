"""The analyses: each job reads its tables from a root folder and returns a DataFrame."""
