"""Parquet storage for jobs: shared scratch space and output directories."""
