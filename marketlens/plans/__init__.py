"""End-to-end jobs: each reads whole tables from a folder and returns a DataFrame."""
