"""Data sources: typed tables, CSV snapshot folders and the demographics sheet."""
