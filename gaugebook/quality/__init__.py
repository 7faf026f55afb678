"""Read-only data quality checks for the raw archive, downloads, stored observations and meters."""
