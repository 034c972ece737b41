"""Data quality audits of incoming batches and stored tables, covering issues that load validation does not catch."""
