"""Data I/O: table schemas, table storage, CSV export ingestion and model persistence."""
