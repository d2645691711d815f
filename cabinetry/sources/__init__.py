"""Input schemas, atomic publishing, and ingestion jobs for raw exports."""
