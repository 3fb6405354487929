"""Jobs: each reads the source tables of a folder and returns a result DataFrame."""
