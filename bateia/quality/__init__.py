"""Data quality checks, audits and validation rules for each layer."""
