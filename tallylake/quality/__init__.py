"""Data quality checks, cross-layer reconciliation, and the quality gates that enforce them."""
