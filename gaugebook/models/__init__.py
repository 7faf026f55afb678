"""Statistical models fitted to the loaded weather and meter data."""
