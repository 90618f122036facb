"""Reconciliation of the card ledger against the processor's settlement files."""
