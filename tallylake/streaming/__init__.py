"""Structured Streaming jobs for transactions, card payments, settlements and customers."""
