"""Data sources and storage: files, databases and the warehouse."""
