"""Datasets for the report pages. All functions read from marts, never from the lots fact table."""
