"""End-to-end jobs: each reads a folder of panel tables and returns a DataFrame."""
