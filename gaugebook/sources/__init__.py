"""I/O for tables, downloaded files, the station catalog and the weather service."""
