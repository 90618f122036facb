"""Run history, alerting and monitoring for pipeline operations."""
