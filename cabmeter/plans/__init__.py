"""Jobs and query entry points over a folder of trip tables."""
