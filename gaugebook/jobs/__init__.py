"""End-to-end jobs that read sources, update tables or folders, and write a run report."""
