"""Ingest raw CSV text into validated tables: staging, validation, insert-if-absent and duplicate logging."""
