"""Jobs that ingest raw source data and keep the stored tables up to date."""
