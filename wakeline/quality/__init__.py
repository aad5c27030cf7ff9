"""Data quality checks and reconciliation audits for delivered and stored rows."""
